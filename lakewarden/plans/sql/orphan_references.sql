-- orphan_references: body over the views of decoded_feed.sql
SELECT 'orders.customer_id' AS relation, order_id AS child_id, customer_id AS parent_id FROM cur_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_items.order_id', order_item_id, order_id FROM cur_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cur_orders)
UNION ALL SELECT 'payments.order_id', payment_id, order_id FROM cur_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cur_orders)
UNION ALL SELECT 'order_items.product_id', order_item_id, product_id FROM cur_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM cur_products)
UNION ALL SELECT 'inventory.product_id', product_id, product_id FROM inventory
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM cur_products)
UNION ALL SELECT 'products.category_id', product_id, category_id FROM cur_products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
