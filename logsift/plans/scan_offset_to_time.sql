-- audit-events from earliest to the seek offset of 2026-03-03T00:00Z (unbounded if none).
WITH b AS (
  SELECT "partition",
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-03 00:00:00+00'),
                  max("offset") + 1) AS e
  FROM records WHERE topic = 'audit-events' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", "key", "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'audit-events' AND "offset" < b.e
