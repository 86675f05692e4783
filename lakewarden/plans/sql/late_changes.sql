-- late_changes: body over the views of decoded_feed.sql
SELECT DISTINCT kafka_partition, kafka_offset, order_id, op, status, created_at, arrived_at,
       epoch_us(arrived_at) - epoch_us(created_at) AS lag_us,
       CASE WHEN epoch_us(arrived_at) - epoch_us(created_at) > 600000000 THEN 'LATE' ELSE 'FUTURE' END AS kind
FROM orders_chg
WHERE op IS DISTINCT FROM 'd' AND created_at IS NOT NULL
  AND abs(epoch_us(arrived_at) - epoch_us(created_at)) > 600000000
