-- freshness_violations: body over the views of decoded_feed.sql
SELECT order_id, shop_id, window_start, created_at, first_arrived_at,
       epoch_us(first_arrived_at) - epoch_us(created_at) AS age_us
FROM enriched WHERE created_at < first_arrived_at - INTERVAL 5 MINUTE
