-- decode_products: body over the views of decoded_feed.sql
SELECT DISTINCT kafka_partition, kafka_offset, op, product_id, name, category_id, price, arrived_at
FROM products_chg
