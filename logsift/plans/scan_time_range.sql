-- device-telemetry between the seek offsets of 2026-03-05T00:00Z and 2026-03-06T12:00Z.
WITH b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00') AS s,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-06 12:00:00+00'),
                  max("offset") + 1) AS e
  FROM records WHERE topic = 'device-telemetry' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", "key", "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'device-telemetry' AND "offset" >= b.s AND "offset" < b.e
