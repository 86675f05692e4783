-- Shared views over change_feed: every message decoded once, per topic typed rows.
-- A message is decodable when its value is one JSON object with an object in
-- "before" or "after"; row fields come from "after", else from "before".
-- A field whose JSON type is wrong reads as NULL.
WITH msg AS (
    SELECT topic, kafka_partition, kafka_offset, msg_key, value, arrived_at,
           TRY(decode(value)) AS t,
           CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS j
    FROM change_feed
), env AS (
    SELECT *,
           coalesce(value IS NOT NULL AND j IS NOT NULL AND json_type(j) = 'OBJECT'
                    AND (coalesce(json_type(j, '$.after') = 'OBJECT', false)
                         OR coalesce(json_type(j, '$.before') = 'OBJECT', false)), false) AS decodable
    FROM msg
), chg AS (
    SELECT topic, kafka_partition, kafka_offset, arrived_at,
           CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
           coalesce(json_type(j, '$.after') = 'OBJECT', false) AS has_after,
           CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after')
                ELSE json_extract(j, '$.before') END AS img
    FROM env WHERE decodable
), orders_chg AS (
    SELECT kafka_partition, kafka_offset, op,
           TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
           TRY_CAST(CASE WHEN json_type(img, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.customer_id') END AS BIGINT) AS customer_id,
           TRY_CAST(CASE WHEN json_type(img, '$.shop_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.shop_id') END AS BIGINT) AS shop_id,
           CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') END AS status,
           make_timestamp(TRY_CAST(CASE WHEN json_type(img, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.created_at') END AS BIGINT))::TIMESTAMPTZ AS created_at,
           make_timestamp(TRY_CAST(CASE WHEN json_type(img, '$.updated_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.updated_at') END AS BIGINT))::TIMESTAMPTZ AS updated_at,
           arrived_at, has_after
    FROM chg WHERE topic = 'cdc.public.orders'
), orders_scored AS (
    SELECT *,
           CASE status WHEN 'PENDING' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'DELIVERED' THEN 3 ELSE 0 END::INTEGER AS status_score,
           coalesce(shop_id = 999, false) AS is_swapped
    FROM orders_chg
), items_chg AS (
    SELECT kafka_partition, kafka_offset, op,
           TRY_CAST(CASE WHEN json_type(img, '$.order_item_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_item_id') END AS BIGINT) AS order_item_id,
           TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
           TRY_CAST(CASE WHEN json_type(img, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.product_id') END AS BIGINT) AS product_id,
           TRY_CAST(CASE WHEN json_type(img, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.quantity') END AS INTEGER) AS quantity,
           TRY_CAST(CASE WHEN json_type(img, '$.price') = 'VARCHAR' THEN json_extract_string(img, '$.price') END AS DECIMAL(10, 2)) AS price,
           arrived_at
    FROM chg WHERE topic = 'cdc.public.order_items'
), payments_chg AS (
    SELECT kafka_partition, kafka_offset, op,
           TRY_CAST(CASE WHEN json_type(img, '$.payment_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.payment_id') END AS BIGINT) AS payment_id,
           TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
           CASE WHEN json_type(img, '$.payment_method') = 'VARCHAR' THEN json_extract_string(img, '$.payment_method') END AS payment_method,
           TRY_CAST(CASE WHEN json_type(img, '$.amount') = 'VARCHAR' THEN json_extract_string(img, '$.amount') END AS DECIMAL(10, 2)) AS amount,
           CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') END AS status,
           make_timestamp(TRY_CAST(CASE WHEN json_type(img, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.created_at') END AS BIGINT))::TIMESTAMPTZ AS created_at,
           arrived_at
    FROM chg WHERE topic = 'cdc.public.payments'
), products_chg AS (
    SELECT kafka_partition, kafka_offset, op,
           TRY_CAST(CASE WHEN json_type(img, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.product_id') END AS BIGINT) AS product_id,
           CASE WHEN json_type(img, '$.name') = 'VARCHAR' THEN json_extract_string(img, '$.name') END AS name,
           TRY_CAST(CASE WHEN json_type(img, '$.category_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.category_id') END AS BIGINT) AS category_id,
           TRY_CAST(CASE WHEN json_type(img, '$.price') = 'VARCHAR' THEN json_extract_string(img, '$.price') END AS DECIMAL(10, 2)) AS price,
           arrived_at
    FROM chg WHERE topic = 'cdc.public.products'
), cur_orders AS (
    SELECT order_id, customer_id, shop_id, status, created_at, updated_at, kafka_offset AS last_offset
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM orders_chg WHERE order_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), cur_items AS (
    SELECT order_item_id, order_id, product_id, quantity, price
    FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM items_chg WHERE order_item_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), cur_payments AS (
    SELECT payment_id, order_id, payment_method, amount, status, created_at
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM payments_chg WHERE payment_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), cur_products AS (
    SELECT product_id, name, category_id, price
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM products_chg WHERE product_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), consolidated AS (
    SELECT order_id, shop_id, is_swapped,
           make_timestamp(epoch_us(created_at) - (epoch_us(created_at) % 600000000))::TIMESTAMPTZ AS window_start,
           make_timestamp(epoch_us(created_at) - (epoch_us(created_at) % 600000000) + 600000000)::TIMESTAMPTZ AS window_end,
           max(status_score) AS final_status_score, max(customer_id) AS cust_id,
           max(created_at) AS created_at, min(arrived_at) AS first_arrived_at
    FROM orders_scored
    WHERE op IS DISTINCT FROM 'd' AND has_after AND created_at IS NOT NULL
    GROUP BY ALL
), basic_tagged AS (
    SELECT *,
           CASE WHEN shop_id = 999 THEN 'INVALID_SHOP_ID'
                WHEN created_at < first_arrived_at - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL' END AS rejection_reason
    FROM consolidated
), deductions AS (
    SELECT i.product_id, i.order_id, o.created_at, sum(coalesce(i.quantity, 0))::BIGINT AS quantity
    FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
    WHERE i.product_id IS NOT NULL AND o.created_at IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT d.product_id, d.order_id, d.created_at, d.quantity,
           coalesce(inv.stock_quantity, 100)::BIGINT AS opening_stock,
           (coalesce(inv.stock_quantity, 100)
            - sum(d.quantity) OVER (PARTITION BY d.product_id ORDER BY d.created_at, d.order_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS balance
    FROM deductions d LEFT JOIN inventory inv ON inv.product_id = d.product_id
), totals AS (
    SELECT order_id, sum(quantity * price)::DECIMAL(38, 2) AS total_price
    FROM cur_items WHERE quantity IS NOT NULL AND price IS NOT NULL GROUP BY order_id
), paid AS (
    SELECT order_id, sum(amount)::DECIMAL(38, 2) AS paid_amount FROM cur_payments GROUP BY order_id
), enriched AS (
    SELECT c.*, t.total_price, p.paid_amount, s.stock_quantity
    FROM consolidated c
    LEFT JOIN totals t ON t.order_id = c.order_id
    LEFT JOIN paid p ON p.order_id = c.order_id
    LEFT JOIN (SELECT order_id, min(balance) AS stock_quantity FROM balances GROUP BY order_id) s
           ON s.order_id = c.order_id
), full_tagged AS (
    SELECT *,
           CASE WHEN created_at < first_arrived_at - INTERVAL 10 MINUTE THEN 'LATE_ARRIVAL'
                WHEN paid_amount IS NULL THEN 'ZOMBIE_ORDER'
                WHEN stock_quantity < 0 THEN 'OVERSELLING'
                WHEN paid_amount < total_price THEN 'PRICE_HIJACK'
                WHEN shop_id = 999 THEN 'SWAPPED_SHOP' END AS rejection_reason
    FROM enriched
), orders_as_of AS (
    SELECT max(arrived_at) AS as_of FROM change_feed WHERE topic = 'cdc.public.orders'
)
