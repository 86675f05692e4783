-- token_payment_violations: body over the views of decoded_feed.sql
SELECT order_id, shop_id, window_start, total_price, paid_amount FROM enriched
WHERE total_price > 1.00 AND paid_amount = 1.00
