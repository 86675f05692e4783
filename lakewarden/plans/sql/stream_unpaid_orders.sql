-- stream_unpaid_orders: orders with no payment arriving within 30 minutes after the order's first arrival
SELECT o.order_id, o.customer_id, o.shop_id, o.created_at, o.arrived_at
FROM (SELECT order_id, arg_min(customer_id, (arrived_at, kafka_offset)) AS customer_id,
             arg_min(shop_id, (arrived_at, kafka_offset)) AS shop_id,
             arg_min(created_at, (arrived_at, kafka_offset)) AS created_at, min(arrived_at) AS arrived_at
      FROM orders_chg WHERE op IN ('c', 'r') AND order_id IS NOT NULL GROUP BY order_id) o
WHERE NOT EXISTS (SELECT 1 FROM payments_chg p
                  WHERE p.op IN ('c', 'r') AND p.order_id = o.order_id
                    AND p.arrived_at <= o.arrived_at + INTERVAL 30 MINUTE)
