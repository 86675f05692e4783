-- unique_order_ids: body over the views of decoded_feed.sql
SELECT order_id, count(*) AS rows FROM enriched WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
