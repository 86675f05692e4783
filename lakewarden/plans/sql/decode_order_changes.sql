-- decode_order_changes: body over the views of decoded_feed.sql
SELECT DISTINCT kafka_partition, kafka_offset, op, order_id, customer_id, shop_id, status, created_at, updated_at,
       status_score, is_swapped, arrived_at
FROM orders_scored
