-- consolidated_orders: body over the views of decoded_feed.sql
SELECT * FROM consolidated
