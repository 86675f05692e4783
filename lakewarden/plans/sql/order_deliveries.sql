-- order_deliveries: each order's deliveries, and the one with the latest time
SELECT o.order_id, o.status AS order_status, count(d.delivery_id) AS deliveries,
       any_value(d.delivery_id) FILTER (rn = 1) AS delivery_id, any_value(d.status) FILTER (rn = 1) AS delivery_status,
       any_value(d.address) FILTER (rn = 1) AS address, any_value(d.updated_at) FILTER (rn = 1) AS updated_at
FROM orders_now o
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) AS rn
           FROM deliveries_now) d ON d.order_id = o.order_id
GROUP BY o.order_id, o.status
