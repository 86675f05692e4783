-- oversold_products: body over the views of decoded_feed.sql
SELECT product_id, max(opening_stock) AS opening_stock,
       arg_min(order_id, (created_at, order_id)) FILTER (WHERE balance < 0) AS first_oversold_order_id,
       min(created_at) FILTER (WHERE balance < 0) AS first_oversold_at,
       min(balance) AS min_balance, count(*) FILTER (WHERE balance < 0) AS oversold_orders
FROM balances GROUP BY product_id HAVING count(*) FILTER (WHERE balance < 0) > 0
