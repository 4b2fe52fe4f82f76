-- device-telemetry from the seek offset of 2026-03-10T00:00Z to latest, key sensor-hub-01, failed status.
WITH b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00') AS s
  FROM records WHERE topic = 'device-telemetry' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'device-telemetry' AND "offset" >= b.s
  AND regexp_matches(decode("key"), 'sensor-hub-01')
  AND regexp_matches(decode("value"), '"status":"failed"')
