-- payments between the seeks of 2026-03-10 and 2026-03-11.
WITH b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00') AS s,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-11 00:00:00+00'),
                  max("offset") + 1) AS e
  FROM records WHERE topic = 'payments' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'payments' AND "offset" >= b.s AND "offset" < b.e
