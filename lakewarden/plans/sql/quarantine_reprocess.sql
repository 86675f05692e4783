-- quarantine_reprocess: quarantined rows judged again by the order's current shop and its window's times
SELECT q.order_id, q.shop_id, q.window_start, q.rejection_reason AS old_reason, c.shop_id AS current_shop_id,
       CASE WHEN c.order_id IS NULL THEN NULL WHEN c.shop_id = 999 THEN 'INVALID_SHOP_ID'
            WHEN t.created_at < t.first_arrived_at - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL' END AS new_reason,
       CASE WHEN c.order_id IS NULL THEN 'GONE' WHEN new_reason IS NULL THEN 'RELEASED' ELSE 'HELD' END AS outcome,
       c.order_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM basic_tagged s WHERE s.rejection_reason IS NULL AND s.order_id = q.order_id
           AND s.window_start = q.window_start AND s.shop_id IS NOT DISTINCT FROM c.shop_id) AS already_silver
FROM basic_tagged q
LEFT JOIN cur_orders c ON c.order_id = q.order_id
JOIN (SELECT order_id, window_start, max(created_at) AS created_at, min(first_arrived_at) AS first_arrived_at
      FROM basic_tagged GROUP BY ALL) t ON t.order_id IS NOT DISTINCT FROM q.order_id AND t.window_start = q.window_start
WHERE q.rejection_reason IS NOT NULL
