-- feed_table_contracts: body over the views of decoded_feed.sql
SELECT 'orders.status' AS rule, order_id AS row_id, length(status)::INTEGER AS length FROM cur_orders WHERE length(status) > 20
UNION ALL SELECT 'payments.payment_method', payment_id, length(payment_method)::INTEGER FROM cur_payments WHERE length(payment_method) > 20
UNION ALL SELECT 'payments.status', payment_id, length(status)::INTEGER FROM cur_payments WHERE length(status) > 20
UNION ALL SELECT 'products.name', product_id, length(name)::INTEGER FROM cur_products WHERE length(name) > 100
UNION ALL SELECT 'order_items.quantity', order_item_id, NULL::INTEGER FROM cur_items WHERE quantity IS NULL OR quantity < 1
