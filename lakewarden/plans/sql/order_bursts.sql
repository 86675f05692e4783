-- order_bursts: body over the views of decoded_feed.sql
SELECT make_timestamp(b * 10000000)::TIMESTAMPTZ AS window_start, make_timestamp((b + 1) * 10000000)::TIMESTAMPTZ AS window_end,
       count(DISTINCT order_id) AS orders
FROM (SELECT order_id, epoch_us(arg_min(created_at, kafka_offset)) // 10000000 AS b
      FROM orders_chg WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL AND created_at IS NOT NULL
      GROUP BY order_id)
GROUP BY b HAVING count(DISTINCT order_id) >= 10
