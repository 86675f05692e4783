-- category_sales_daily: current lines of current orders by creation day and category
SELECT (o.created_at AT TIME ZONE 'UTC')::DATE AS day, p.category_id, any_value(c.name) AS category_name,
       count(DISTINCT o.order_id) AS orders, sum(coalesce(i.quantity, 0))::BIGINT AS units,
       sum(CASE WHEN o.clean THEN coalesce(i.quantity * i.price, 0) ELSE 0 END)::DECIMAL(38, 2) AS clean_revenue,
       sum(CASE WHEN o.clean THEN 0 ELSE coalesce(i.quantity * i.price, 0) END)::DECIMAL(38, 2) AS quarantined_revenue
FROM cur_items i
JOIN (SELECT *, EXISTS (SELECT 1 FROM full_tagged t WHERE t.rejection_reason IS NULL AND t.order_id = x.order_id
                        AND t.shop_id IS NOT DISTINCT FROM x.shop_id) AS clean FROM cur_orders x) o ON o.order_id = i.order_id
LEFT JOIN cur_products p ON p.product_id = i.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY 1, 2
