-- stream_order_bursts: order bursts over the orders whose first change was admitted (within 10 minutes of its arrival, or without a creation time)
SELECT make_timestamp(b * 10000000)::TIMESTAMPTZ AS window_start, make_timestamp((b + 1) * 10000000)::TIMESTAMPTZ AS window_end,
       count(*) AS orders
FROM (SELECT order_id, epoch_us(arg_min(created_at, kafka_offset)) // 10000000 AS b, arg_min(created_at, kafka_offset) AS c,
             arg_min(coalesce(abs(epoch_us(arrived_at) - epoch_us(created_at)) > 600000000, false), kafka_offset) AS diverted
      FROM orders_chg WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL
      GROUP BY order_id)
WHERE c IS NOT NULL AND NOT diverted
GROUP BY b HAVING count(*) >= 10
