-- redelivered_messages: body over the views of decoded_feed.sql
SELECT topic, kafka_partition, kafka_offset, any_value(msg_key) AS msg_key, any_value(arrived_at) AS arrived_at,
       count(*) AS copies
FROM change_feed GROUP BY topic, kafka_partition, kafka_offset HAVING count(*) > 1
