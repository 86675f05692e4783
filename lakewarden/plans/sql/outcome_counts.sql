-- outcome_counts: body over the views of decoded_feed.sql
SELECT rejection_reason, count(*) AS rows FROM basic_tagged GROUP BY rejection_reason
