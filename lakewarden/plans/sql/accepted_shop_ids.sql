-- accepted_shop_ids: body over the views of decoded_feed.sql
SELECT shop_id, count(*) AS rows FROM enriched WHERE shop_id IS NOT NULL AND shop_id NOT BETWEEN 1 AND 50 GROUP BY shop_id
