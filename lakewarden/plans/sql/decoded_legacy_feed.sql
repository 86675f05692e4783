-- Views over legacy_feed: the current rows of the older schema's tables, by the same decoding as for change_feed.
WITH msg AS (
    SELECT topic, kafka_partition, kafka_offset, msg_key, value, arrived_at,
           TRY(decode(value)) AS t,
           CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS j
    FROM legacy_feed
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
), orders_now AS (
    SELECT * EXCLUDE (rn, op)
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM (SELECT kafka_partition, kafka_offset, op,
                       TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.customer_id') END AS BIGINT) AS customer_id,
                       CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') END AS status
                FROM chg WHERE topic = 'cdc.public.orders') WHERE order_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), order_items_now AS (
    SELECT * EXCLUDE (rn, op)
    FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM (SELECT kafka_partition, kafka_offset, op,
                       TRY_CAST(CASE WHEN json_type(img, '$.order_item_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_item_id') END AS BIGINT) AS order_item_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.product_id') END AS BIGINT) AS product_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.unit_price') = 'VARCHAR' THEN json_extract_string(img, '$.unit_price') END AS DECIMAL(10, 2)) AS unit_price
                FROM chg WHERE topic = 'cdc.public.order_items') WHERE order_item_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), payments_now AS (
    SELECT * EXCLUDE (rn, op)
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM (SELECT kafka_partition, kafka_offset, op,
                       TRY_CAST(CASE WHEN json_type(img, '$.payment_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.payment_id') END AS BIGINT) AS payment_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
                       CASE WHEN json_type(img, '$.payment_method') = 'VARCHAR' THEN json_extract_string(img, '$.payment_method') END AS payment_method,
                       TRY_CAST(CASE WHEN json_type(img, '$.amount') = 'VARCHAR' THEN json_extract_string(img, '$.amount') END AS DECIMAL(10, 2)) AS amount,
                       CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') END AS status
                FROM chg WHERE topic = 'cdc.public.payments') WHERE payment_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), products_now AS (
    SELECT * EXCLUDE (rn, op)
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM (SELECT kafka_partition, kafka_offset, op,
                       TRY_CAST(CASE WHEN json_type(img, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.product_id') END AS BIGINT) AS product_id,
                       CASE WHEN json_type(img, '$.name') = 'VARCHAR' THEN json_extract_string(img, '$.name') END AS name,
                       TRY_CAST(CASE WHEN json_type(img, '$.category_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.category_id') END AS BIGINT) AS category_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.price') = 'VARCHAR' THEN json_extract_string(img, '$.price') END AS DECIMAL(10, 2)) AS price
                FROM chg WHERE topic = 'cdc.public.products') WHERE product_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
), deliveries_now AS (
    SELECT * EXCLUDE (rn, op)
    FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
          FROM (SELECT kafka_partition, kafka_offset, op,
                       TRY_CAST(CASE WHEN json_type(img, '$.delivery_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.delivery_id') END AS BIGINT) AS delivery_id,
                       TRY_CAST(CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.order_id') END AS BIGINT) AS order_id,
                       CASE WHEN json_type(img, '$.address') = 'VARCHAR' THEN json_extract_string(img, '$.address') END AS address,
                       CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') END AS status,
                       make_timestamp(TRY_CAST(CASE WHEN json_type(img, '$.updated_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(img, '$.updated_at') END AS BIGINT))::TIMESTAMPTZ AS updated_at
                FROM chg WHERE topic = 'cdc.public.deliveries') WHERE delivery_id IS NOT NULL)
    WHERE rn = 1 AND op IS DISTINCT FROM 'd'
)
