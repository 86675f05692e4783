-- negative_stock_violations: body over the views of decoded_feed.sql
SELECT order_id, shop_id, window_start, stock_quantity FROM enriched WHERE stock_quantity < 0
