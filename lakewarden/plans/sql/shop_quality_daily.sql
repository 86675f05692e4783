-- shop_quality_daily: body over the views of decoded_feed.sql
SELECT shop_id, CAST(created_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE rejection_reason IS NULL) AS clean,
       count(*) FILTER (WHERE rejection_reason = 'LATE_ARRIVAL') AS late_arrival,
       count(*) FILTER (WHERE rejection_reason = 'ZOMBIE_ORDER') AS zombie_order,
       count(*) FILTER (WHERE rejection_reason = 'OVERSELLING') AS overselling,
       count(*) FILTER (WHERE rejection_reason = 'PRICE_HIJACK') AS price_hijack,
       count(*) FILTER (WHERE rejection_reason = 'SWAPPED_SHOP') AS swapped_shop
FROM full_tagged GROUP BY ALL
