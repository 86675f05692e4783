-- accepted_status_scores: body over the views of decoded_feed.sql
SELECT final_status_score, count(*) AS rows FROM enriched
WHERE final_status_score IS NOT NULL AND final_status_score NOT BETWEEN 0 AND 3 GROUP BY final_status_score
