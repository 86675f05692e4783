-- recover_lost_changes: old rows that differ from what the key's last readable message left
, side AS (
    SELECT DISTINCT e.kafka_partition, e.kafka_offset, e.msg_key, e.decodable, json_extract_string(e.j, '$.op') AS op,
           CASE WHEN json_type(e.j, '$.before') = 'OBJECT' THEN json_extract(e.j, '$.before') END AS b,
           CASE WHEN json_type(e.j, '$.after') = 'OBJECT' THEN json_extract(e.j, '$.after') END AS a
    FROM env e WHERE topic = 'cdc.public.orders'
), typed AS (
    SELECT kafka_partition, kafka_offset, msg_key, decodable, op,
           CASE WHEN b IS NOT NULL THEN {'order_id': TRY_CAST(CASE WHEN json_type(b, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(b, '$.order_id') END AS BIGINT),
               'customer_id': TRY_CAST(CASE WHEN json_type(b, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(b, '$.customer_id') END AS BIGINT),
               'shop_id': TRY_CAST(CASE WHEN json_type(b, '$.shop_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(b, '$.shop_id') END AS BIGINT),
               'status': CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN json_extract_string(b, '$.status') END,
               'created_at': make_timestamp(TRY_CAST(CASE WHEN json_type(b, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(b, '$.created_at') END AS BIGINT))::TIMESTAMPTZ,
               'updated_at': make_timestamp(TRY_CAST(CASE WHEN json_type(b, '$.updated_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(b, '$.updated_at') END AS BIGINT))::TIMESTAMPTZ} END AS old_row, CASE WHEN a IS NOT NULL THEN {'order_id': TRY_CAST(CASE WHEN json_type(a, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(a, '$.order_id') END AS BIGINT),
               'customer_id': TRY_CAST(CASE WHEN json_type(a, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(a, '$.customer_id') END AS BIGINT),
               'shop_id': TRY_CAST(CASE WHEN json_type(a, '$.shop_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(a, '$.shop_id') END AS BIGINT),
               'status': CASE WHEN json_type(a, '$.status') = 'VARCHAR' THEN json_extract_string(a, '$.status') END,
               'created_at': make_timestamp(TRY_CAST(CASE WHEN json_type(a, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(a, '$.created_at') END AS BIGINT))::TIMESTAMPTZ,
               'updated_at': make_timestamp(TRY_CAST(CASE WHEN json_type(a, '$.updated_at') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(a, '$.updated_at') END AS BIGINT))::TIMESTAMPTZ} END AS new_row,
           row_number() OVER (PARTITION BY msg_key ORDER BY kafka_offset) AS place
    FROM side
), seen AS (
    SELECT *, lag(new_row) OVER w AS prior, coalesce(lag(place) OVER w, 0) AS prior_place
    FROM typed WHERE decodable WINDOW w AS (PARTITION BY msg_key ORDER BY kafka_offset)
)
SELECT kafka_partition, kafka_offset, old_row.order_id, old_row.customer_id, old_row.shop_id, old_row.status,
       old_row.created_at, old_row.updated_at, place - prior_place - 1 AS unreadable
FROM seen WHERE op IN ('u', 'd') AND old_row IS NOT NULL AND old_row IS DISTINCT FROM prior
