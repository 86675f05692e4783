-- stream_late_fold: the cleanse with and without late output, group by group
, input AS (
    SELECT DISTINCT kafka_partition, kafka_offset, order_id, shop_id, status_score, customer_id, created_at, arrived_at,
           make_timestamp((epoch_us(created_at) // 600000000) * 600000000)::TIMESTAMPTZ AS window_start,
           (epoch_us(created_at) // 600000000 + 1) * 600000000 <= epoch_us(arrived_at)
           OR epoch_us(created_at) - epoch_us(arrived_at) > 600000000 AS late
    FROM orders_scored WHERE op IS DISTINCT FROM 'd' AND has_after AND created_at IS NOT NULL
), sides AS (
    SELECT order_id, shop_id, window_start, count(*) FILTER (late) AS late_messages, count(*) FILTER (NOT late) AS streamed,
           max(customer_id) FILTER (NOT late) AS old_cust_id, max(customer_id) AS new_cust_id,
           max(status_score) FILTER (NOT late) AS old_score, max(status_score) AS new_score,
           max(created_at) FILTER (NOT late) AS old_created_at, max(created_at) AS new_created_at,
           min(arrived_at) FILTER (NOT late) AS old_first_arrived_at, min(arrived_at) AS new_first_arrived_at
    FROM input GROUP BY ALL
), tagged AS (
    SELECT *, CASE WHEN streamed = 0 THEN NULL WHEN shop_id = 999 THEN 'INVALID_SHOP_ID'
                   WHEN old_created_at < old_first_arrived_at - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL' END AS old_reason,
           CASE WHEN shop_id = 999 THEN 'INVALID_SHOP_ID'
                WHEN new_created_at < new_first_arrived_at - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL' END AS new_reason
    FROM sides
)
SELECT order_id, shop_id, window_start, late_messages,
       CASE WHEN streamed = 0 THEN 'ADDED'
            WHEN (old_cust_id, old_score, old_created_at, old_first_arrived_at, old_reason)
                 IS DISTINCT FROM (new_cust_id, new_score, new_created_at, new_first_arrived_at, new_reason) THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS effect,
       old_cust_id, new_cust_id, old_score, new_score, old_created_at, new_created_at,
       old_first_arrived_at, new_first_arrived_at, old_reason, new_reason
FROM tagged
