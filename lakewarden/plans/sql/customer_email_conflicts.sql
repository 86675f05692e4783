-- customer_email_conflicts: body over the views of decoded_feed.sql
SELECT email_normalized, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized, customer_id
      FROM customers WHERE email IS NOT NULL AND customer_id IS NOT NULL)
GROUP BY email_normalized HAVING count(*) >= 2
