-- flash_sales: an order is in a sale if ten orders lie in the ten seconds from some order at most ten seconds before it
, firsts AS (
    SELECT order_id, customer_id, created_at, epoch_us(created_at) AS us
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset) AS rn
          FROM orders_chg WHERE op IS DISTINCT FROM 'd' AND order_id IS NOT NULL AND created_at IS NOT NULL)
    WHERE rn = 1
), crowds AS (
    SELECT *, count(*) OVER (ORDER BY us RANGE BETWEEN CURRENT ROW AND 9999999 FOLLOWING) >= 10 AS opens FROM firsts
), reached AS (
    SELECT *, max(CASE WHEN opens THEN us END) OVER (ORDER BY us RANGE UNBOUNDED PRECEDING) AS opened FROM crowds
), linked AS (
    SELECT *, lag(opened) OVER (ORDER BY us) AS opened_before FROM reached
), numbered AS (
    SELECT *, sum(CASE WHEN us - opened_before < 10000000 THEN 0 ELSE 1 END) OVER (ORDER BY us RANGE UNBOUNDED PRECEDING) AS sale
    FROM linked WHERE us - opened < 10000000
), brought AS (
    SELECT order_id, sum(quantity * price) AS revenue FROM cur_items GROUP BY order_id
)
SELECT min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(b.revenue), 0)::DECIMAL(38, 2) AS revenue,
       count(*) FILTER (n.order_id IN (SELECT order_id FROM balances WHERE balance < 0)) AS oversold_orders
FROM numbered n LEFT JOIN brought b ON b.order_id = n.order_id
GROUP BY sale
