-- Records and payload bytes per topic per UTC hour.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM records)
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '2000-01-01 00:00:00+00') AS hour,
       count(*) AS records, coalesce(sum(octet_length("value")), 0)::BIGINT AS value_bytes
FROM r GROUP BY ALL
