-- Partitions whose stored start lies below the broker's newest answered start.
WITH b AS (
  SELECT topic, "partition", log_start_offset AS broker_start FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_start_offset DESC) AS rn
    FROM partition_offsets WHERE log_start_offset IS NOT NULL) WHERE rn = 1
), s AS (SELECT topic, "partition", min("offset") AS stored_start FROM records GROUP BY ALL)
SELECT s.topic, s."partition", stored_start, broker_start,
       (SELECT count(DISTINCT "offset") FROM records r
        WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" < b.broker_start) AS lost
FROM s JOIN b ON s.topic = b.topic AND s."partition" = b."partition"
WHERE stored_start < broker_start
