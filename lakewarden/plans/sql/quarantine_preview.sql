-- quarantine_preview: body over the views of decoded_feed.sql
SELECT order_id, shop_id, window_start, rejection_reason, created_at FROM basic_tagged
WHERE rejection_reason IS NOT NULL
ORDER BY created_at, order_id, shop_id NULLS FIRST, window_start LIMIT 20
