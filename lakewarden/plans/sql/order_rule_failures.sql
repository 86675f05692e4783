-- order_rule_failures: body over the views of decoded_feed.sql
SELECT order_id, shop_id, window_start, failed_rules, failed_rules[1] AS first_rule
FROM (SELECT order_id, shop_id, window_start,
             list_filter([CASE WHEN created_at < first_arrived_at - INTERVAL 10 MINUTE THEN 'LATE_ARRIVAL' END,
                          CASE WHEN paid_amount IS NULL THEN 'ZOMBIE_ORDER' END,
                          CASE WHEN stock_quantity < 0 THEN 'OVERSELLING' END,
                          CASE WHEN paid_amount < total_price THEN 'PRICE_HIJACK' END,
                          CASE WHEN shop_id = 999 THEN 'SWAPPED_SHOP' END], lambda x: x IS NOT NULL) AS failed_rules
      FROM enriched)
WHERE len(failed_rules) > 0
