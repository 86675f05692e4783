-- feed_to_current_tables: body over the views of decoded_feed.sql
SELECT m.topic, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT decodable) AS dead_letters,
       count(*) FILTER (WHERE decodable AND json_extract_string(j, '$.op') IN ('c', 'r')) AS inserts,
       count(*) FILTER (WHERE decodable AND json_extract_string(j, '$.op') = 'u') AS updates,
       count(*) FILTER (WHERE decodable AND json_extract_string(j, '$.op') = 'd') AS deletes,
       any_value(k.live_keys) AS live_keys
FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM env) m
LEFT JOIN (SELECT 'cdc.public.orders' AS topic, count(*) AS live_keys FROM cur_orders
           UNION ALL SELECT 'cdc.public.order_items', count(*) FROM cur_items
           UNION ALL SELECT 'cdc.public.payments', count(*) FROM cur_payments
           UNION ALL SELECT 'cdc.public.products', count(*) FROM cur_products) k ON k.topic = m.topic
GROUP BY m.topic
