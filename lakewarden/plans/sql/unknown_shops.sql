-- unknown_shops: body over the views of decoded_feed.sql
SELECT order_id, shop_id FROM cur_orders WHERE shop_id IS NOT NULL AND shop_id NOT BETWEEN 1 AND 50
