-- feed_type_drift: every top-level field of both feeds' row images, with its JSON type
, both_feeds AS (
    SELECT 'change_feed' AS feed, * FROM change_feed UNION ALL SELECT 'legacy_feed', * FROM legacy_feed
), texts AS (
    SELECT feed, topic, kafka_partition, kafka_offset, arrived_at,
           CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS j
    FROM both_feeds
), images AS (
    SELECT DISTINCT feed, topic, kafka_partition, kafka_offset, arrived_at,
           CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after') ELSE json_extract(j, '$.before') END AS img
    FROM texts
    WHERE json_type(j) = 'OBJECT' AND (json_type(j, '$.after') = 'OBJECT' OR json_type(j, '$.before') = 'OBJECT')
), named AS (
    SELECT *, unnest(json_keys(img)) AS field FROM images
), typed AS (
    SELECT *, CASE json_type(img, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM named
)
SELECT feed, topic, field, json_type, count(*) AS messages,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       json_type = 'null' OR json_type = CASE WHEN field = 'quantity' OR field LIKE '%\_id' ESCAPE '\' OR field LIKE '%\_at' ESCAPE '\'
                                              THEN 'number' ELSE 'string' END AS readable
FROM typed GROUP BY ALL
