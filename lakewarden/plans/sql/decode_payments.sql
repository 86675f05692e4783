-- decode_payments: body over the views of decoded_feed.sql
SELECT DISTINCT kafka_partition, kafka_offset, op, payment_id, order_id, payment_method, amount, status, created_at, arrived_at
FROM payments_chg
