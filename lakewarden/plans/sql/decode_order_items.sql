-- decode_order_items: body over the views of decoded_feed.sql
SELECT DISTINCT kafka_partition, kafka_offset, op, order_item_id, order_id, product_id, quantity, price, arrived_at
FROM items_chg
