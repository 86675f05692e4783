-- null_order_ids: body over the views of decoded_feed.sql
SELECT shop_id, window_start, created_at FROM enriched WHERE order_id IS NULL
