-- app-logs from earliest up to the seek offset of 2026-03-02T00:00Z (to the end where none).
WITH b AS (
  SELECT "partition",
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
                  max("offset") + 1) AS e
  FROM records WHERE topic = 'app-logs' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'app-logs' AND "offset" < b.e
