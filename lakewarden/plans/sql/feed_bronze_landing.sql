-- feed_bronze_landing: one row per landed position, copies once, with the arrival date
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
       topic, kafka_partition, kafka_offset, msg_key, value, arrived_at, CAST(arrived_at AS DATE) AS arrival_date
FROM change_feed
