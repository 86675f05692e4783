-- late_arrivals: body over the views of decoded_feed.sql
SELECT order_id, created_at, first_arrived_at, epoch_us(first_arrived_at) - epoch_us(created_at) AS lag_us
FROM (SELECT order_id, arg_min(created_at, (arrived_at, kafka_offset)) AS created_at, min(arrived_at) AS first_arrived_at
      FROM orders_chg WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL AND created_at IS NOT NULL
      GROUP BY order_id)
WHERE epoch_us(first_arrived_at) - epoch_us(created_at) > 600000000
