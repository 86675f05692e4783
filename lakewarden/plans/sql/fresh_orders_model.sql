-- fresh_orders_model: body over the views of decoded_feed.sql
SELECT order_id, cust_id, shop_id, total_price, paid_amount, stock_quantity, final_status_score, created_at,
       window_start, window_end
FROM enriched e, orders_as_of a
WHERE shop_id <> 999
  AND NOT coalesce(created_at < first_arrived_at - INTERVAL 1 HOUR, false)
  AND created_at >= a.as_of - INTERVAL 1 HOUR AND created_at <= a.as_of
