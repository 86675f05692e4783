-- underpriced_lines: current order lines priced below the catalogue price in force at the line's commit time
, item_msgs AS (
    SELECT DISTINCT c.*, TRY_CAST(json_extract(j, '$.source.ts_ms') AS BIGINT) AS ts_ms
    FROM items_chg c JOIN env e ON e.topic = 'cdc.public.order_items'
        AND e.kafka_partition = c.kafka_partition AND e.kafka_offset = c.kafka_offset
), lines AS (
    SELECT order_item_id, order_id, product_id, price, ts_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM item_msgs WHERE order_item_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), versions AS (
    SELECT DISTINCT p.product_id, p.price, p.kafka_offset, TRY_CAST(json_extract(e.j, '$.source.ts_ms') AS BIGINT) AS ts_ms
    FROM products_chg p JOIN env e ON e.topic = 'cdc.public.products'
        AND e.kafka_partition = p.kafka_partition AND e.kafka_offset = p.kafka_offset
    WHERE p.op IS DISTINCT FROM 'd' AND p.product_id IS NOT NULL AND p.price IS NOT NULL
)
SELECT order_item_id, order_id, product_id, price, catalogue_price, catalogue_price - price AS gap
FROM (SELECT l.order_item_id, l.order_id, l.product_id, l.price,
             arg_max(v.price, (v.ts_ms, v.kafka_offset)) AS catalogue_price
      FROM lines l JOIN versions v ON v.product_id = l.product_id AND v.ts_ms <= l.ts_ms
      WHERE l.price IS NOT NULL AND v.ts_ms IS NOT NULL
      GROUP BY ALL)
WHERE price < catalogue_price
