-- legacy_migration: rows by table, with the first reason that keeps them out of the current schema
, p AS (
    SELECT product_id, price, CASE WHEN length(name) > 100 THEN 'TOO_LONG'
           WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) THEN 'ORPHAN' END AS reason
    FROM products_now
), o AS (
    SELECT order_id, CASE WHEN length(status) > 20 THEN 'TOO_LONG'
           WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'ORPHAN' END AS reason
    FROM orders_now
)
SELECT 'products' AS table_name, product_id AS row_id, price AS money, reason FROM p
UNION ALL SELECT 'orders', order_id, NULL, reason FROM o
UNION ALL SELECT 'order_items', order_item_id, unit_price,
       CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL) THEN 'ORPHAN'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE reason IS NULL) THEN 'ORPHAN' END
FROM order_items_now
UNION ALL SELECT 'payments', payment_id, amount,
       CASE WHEN length(status) > 20 OR length(payment_method) > 20 THEN 'TOO_LONG'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL) THEN 'ORPHAN' END
FROM payments_now
