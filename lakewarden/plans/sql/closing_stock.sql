-- closing_stock: body over the views of decoded_feed.sql
SELECT product_id, opening_stock, sold, opening_stock - sold AS closing_stock,
       product_id IN (SELECT product_id FROM cur_products) AS known_product
FROM (SELECT coalesce(i.product_id, s.product_id) AS product_id,
             coalesce(i.stock_quantity, 100)::BIGINT AS opening_stock, coalesce(s.sold, 0)::BIGINT AS sold
      FROM inventory i FULL JOIN (SELECT product_id, sum(quantity) AS sold FROM balances GROUP BY product_id) s
        ON s.product_id = i.product_id)
