-- status_repairs: body over the views of decoded_feed.sql
SELECT m.order_id, m.max_status_score, o.status AS current_status,
       (CASE o.status WHEN 'PENDING' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'DELIVERED' THEN 3 ELSE 0 END)::INTEGER AS current_status_score
FROM (SELECT order_id, max(final_status_score) AS max_status_score FROM consolidated GROUP BY order_id) m
JOIN cur_orders o ON o.order_id = m.order_id
WHERE m.max_status_score <> (CASE o.status WHEN 'PENDING' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'DELIVERED' THEN 3 ELSE 0 END)
