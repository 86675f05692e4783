-- status_regressions: body over the views of decoded_feed.sql
SELECT order_id, kafka_offset, status, status_score, prior_max_score, arrived_at
FROM (SELECT order_id, kafka_offset, status, status_score, arrived_at,
             coalesce(max(status_score) OVER (PARTITION BY order_id ORDER BY kafka_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_max_score
      FROM (SELECT DISTINCT order_id, kafka_offset, status, status_score, arrived_at
            FROM orders_scored WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL))
WHERE status_score >= 1 AND status_score < prior_max_score
