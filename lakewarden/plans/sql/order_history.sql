-- order_history: runs of changes that agree in customer, shop and status, ended by any other change or a delete
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY min(kafka_offset)))::INTEGER AS version,
       any_value(customer_id) AS customer_id, any_value(shop_id) AS shop_id, any_value(status) AS status,
       min(arrived_at) AS valid_from, nullif(arg_max(next_arrival, kafka_offset), 'infinity') AS valid_to, count(*) AS changes
FROM (SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY kafka_offset) AS run
      FROM (SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 1 ELSE 0 END AS starts,
                   coalesce(lead(arrived_at) OVER w, 'infinity') AS next_arrival
            FROM (SELECT DISTINCT order_id, kafka_offset, customer_id, shop_id, status, arrived_at, op,
                         {'d': op IS NOT DISTINCT FROM 'd', 'c': customer_id, 's': shop_id, 't': status} AS state
                  FROM orders_chg WHERE order_id IS NOT NULL)
            WINDOW w AS (PARTITION BY order_id ORDER BY kafka_offset)))
WHERE op IS DISTINCT FROM 'd'
GROUP BY order_id, run
