-- silver_assertions: the seven tests over the fresh-orders model, with failure counts
, fresh AS (
    SELECT e.order_id, e.cust_id, e.shop_id, e.total_price, e.paid_amount, e.stock_quantity,
           e.final_status_score, e.created_at, e.window_start, e.window_end, a.as_of
    FROM enriched e, orders_as_of a
    WHERE e.shop_id <> 999
      AND NOT coalesce(e.created_at < e.first_arrived_at - INTERVAL 1 HOUR, false)
      AND e.created_at >= a.as_of - INTERVAL 1 HOUR AND e.created_at <= a.as_of
), results AS (
    SELECT 'unique_order_id' AS test_name,
           (SELECT count(*) FROM (SELECT order_id FROM fresh WHERE order_id IS NOT NULL
                                  GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_order_id', (SELECT count(*) FROM fresh WHERE order_id IS NULL)
    UNION ALL SELECT 'accepted_shop_id', (SELECT count(*) FROM fresh
                                          WHERE shop_id IS NOT NULL AND shop_id NOT BETWEEN 1 AND 50)
    UNION ALL SELECT 'accepted_final_status_score',
                     (SELECT count(*) FROM fresh WHERE final_status_score IS NOT NULL
                                                   AND final_status_score NOT BETWEEN 0 AND 3)
    UNION ALL SELECT 'no_late_arrival', (SELECT count(*) FROM fresh WHERE created_at < as_of - INTERVAL 5 MINUTE)
    UNION ALL SELECT 'no_overselling', (SELECT count(*) FROM fresh WHERE stock_quantity < 0)
    UNION ALL SELECT 'no_price_hijack', (SELECT count(*) FROM fresh WHERE total_price > 1.00 AND paid_amount = 1.00)
)
SELECT test_name, failures, failures = 0 AS passed FROM results
