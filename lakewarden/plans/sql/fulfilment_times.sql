-- fulfilment_times: exact ranks from each shop's sorted list of times
, steps AS (
    SELECT order_id, shop_id, status_score, epoch_us(updated_at) - epoch_us(created_at) AS us,
           row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset) AS place,
           row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset DESC) AS from_end,
           row_number() OVER (PARTITION BY order_id, status_score >= 2 ORDER BY kafka_offset) AS ship_place,
           row_number() OVER (PARTITION BY order_id, status_score = 3 ORDER BY kafka_offset) AS deliver_place
    FROM orders_scored WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL
), per_order AS (
    SELECT order_id, max(CASE WHEN from_end = 1 THEN shop_id END) AS shop_id,
           bool_or(status_score >= 2) AS shipped, bool_or(status_score = 3) AS delivered,
           max(CASE WHEN status_score >= 2 AND ship_place = 1 THEN us END) AS ship_us,
           max(CASE WHEN status_score = 3 AND deliver_place = 1 THEN us END) AS deliver_us
    FROM steps GROUP BY order_id HAVING max(CASE WHEN place = 1 THEN status_score END) < 2
), per_shop AS (
    SELECT shop_id, count(*) AS orders, count(*) FILTER (shipped) AS shipped, count(*) FILTER (delivered) AS delivered,
           list(ship_us ORDER BY ship_us) FILTER (ship_us IS NOT NULL) AS s,
           list(deliver_us ORDER BY deliver_us) FILTER (deliver_us IS NOT NULL) AS d
    FROM per_order GROUP BY shop_id
)
SELECT shop_id, orders, shipped, delivered,
       s[(50 * len(s) + 99) // 100] AS ship_p50_us, s[(95 * len(s) + 99) // 100] AS ship_p95_us,
       d[(50 * len(d) + 99) // 100] AS deliver_p50_us, d[(95 * len(d) + 99) // 100] AS deliver_p95_us
FROM per_shop
