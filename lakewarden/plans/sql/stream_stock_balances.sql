-- stream_stock_balances: per product, inserted order lines deducted in (first arrival, order) order
SELECT l.product_id, l.order_id, l.first_arrived_at, l.quantity,
       coalesce(inv.stock_quantity, 100)::BIGINT AS opening_stock,
       (coalesce(inv.stock_quantity, 100)
        - sum(l.quantity) OVER (PARTITION BY l.product_id ORDER BY l.first_arrived_at, l.order_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS balance
FROM (SELECT product_id, order_id, sum(coalesce(quantity, 0))::BIGINT AS quantity, min(arrived_at) AS first_arrived_at
      FROM (SELECT DISTINCT kafka_partition, kafka_offset, product_id, order_id, quantity, arrived_at
            FROM items_chg WHERE op IN ('c', 'r') AND product_id IS NOT NULL AND order_id IS NOT NULL)
      GROUP BY product_id, order_id) l
LEFT JOIN inventory inv ON inv.product_id = l.product_id
