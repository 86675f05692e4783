-- payment_retries: a failed payment and the next payment of the same order, by (created_at, payment_id)
SELECT order_id, payment_id AS failed_payment_id, created_at AS failed_at, retry_payment_id, retry_at,
       retry_status, retry_amount, epoch_us(retry_at) - epoch_us(created_at) AS delay_us
FROM (SELECT order_id, payment_id, status, created_at,
             lead(payment_id) OVER w AS retry_payment_id, lead(created_at) OVER w AS retry_at,
             lead(status) OVER w AS retry_status, lead(amount) OVER w AS retry_amount
      FROM cur_payments WHERE order_id IS NOT NULL AND created_at IS NOT NULL
      WINDOW w AS (PARTITION BY order_id ORDER BY created_at, payment_id))
WHERE status = 'FAILED' AND retry_payment_id IS NOT NULL
