-- Stored end, broker end and lag per partition in either table.
WITH s AS (SELECT topic, "partition", max("offset") + 1 AS stored_end FROM records GROUP BY ALL),
b AS (
  SELECT topic, "partition", log_end_offset AS broker_end FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_end_offset DESC) AS rn
    FROM partition_offsets) WHERE rn = 1
)
SELECT coalesce(s.topic, b.topic) AS topic, coalesce(s."partition", b."partition") AS "partition",
       stored_end, broker_end, broker_end - stored_end AS lag
FROM s FULL OUTER JOIN b ON s.topic = b.topic AND s."partition" = b."partition"
