-- unpaid_orders: body over the views of decoded_feed.sql
SELECT o.order_id, o.customer_id, o.shop_id, o.created_at,
       coalesce(bool_or(p.created_at > o.created_at + INTERVAL 30 MINUTE), false) AS has_late_payment
FROM cur_orders o LEFT JOIN cur_payments p ON p.order_id = o.order_id AND p.created_at IS NOT NULL
WHERE o.created_at IS NOT NULL
GROUP BY ALL
HAVING NOT coalesce(bool_or(p.created_at <= o.created_at + INTERVAL 30 MINUTE), false)
