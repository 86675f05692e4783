-- stream_late_changes: consolidation input (copies included) more than 10 minutes from arrival, or whose 10-minute window ended by arrival
SELECT kafka_partition, kafka_offset, order_id, op, status, created_at, arrived_at, lag_us,
       CASE WHEN lag_us > 600000000 THEN 'LATE' WHEN lag_us < -600000000 THEN 'FUTURE' ELSE 'BEHIND_WINDOW' END AS kind
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(created_at) AS lag_us,
             (epoch_us(created_at) // 600000000 + 1) * 600000000 AS window_end_us
      FROM orders_chg
      WHERE op IS DISTINCT FROM 'd' AND has_after AND created_at IS NOT NULL)
WHERE abs(lag_us) > 600000000 OR window_end_us <= epoch_us(arrived_at)
