-- double_submits: body over the views of decoded_feed.sql
SELECT order_id, customer_id, created_at, prev_order_id, prev_created_at,
       epoch_us(created_at) - epoch_us(prev_created_at) AS gap_us
FROM (SELECT order_id, customer_id, created_at,
             lag(order_id) OVER w AS prev_order_id, lag(created_at) OVER w AS prev_created_at
      FROM (SELECT order_id, arg_min(customer_id, kafka_offset) AS customer_id, arg_min(created_at, kafka_offset) AS created_at
            FROM orders_chg WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL GROUP BY order_id)
      WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, order_id))
WHERE prev_order_id IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_created_at) <= 10000000
