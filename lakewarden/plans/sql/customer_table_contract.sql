-- customer_table_contract: body over the views of decoded_feed.sql
SELECT rule, customer_id, count(*) AS rows FROM (
    SELECT 'NULL_KEY' AS rule, customer_id FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'FIRST_NAME_TOO_LONG', customer_id FROM customers WHERE length(first_name) > 50
    UNION ALL SELECT 'LAST_NAME_TOO_LONG', customer_id FROM customers WHERE length(last_name) > 50
    UNION ALL SELECT 'EMAIL_TOO_LONG', customer_id FROM customers WHERE length(email) > 100
) GROUP BY ALL
UNION ALL
SELECT 'DUPLICATE_KEY', customer_id, count(*) FROM customers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
