-- payments from the seek offset of 2026-03-20T00:00Z to latest.
WITH b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-20 00:00:00+00') AS s
  FROM records WHERE topic = 'payments' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", "key", "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'payments' AND "offset" >= b.s
