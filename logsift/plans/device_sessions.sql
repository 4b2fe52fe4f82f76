-- Sessions of devices that never pause for more than 30 minutes.
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "key", "timestamp" FROM records WHERE topic = 'device-telemetry' AND "key" IS NOT NULL
), g AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY "key" ORDER BY "timestamp") > INTERVAL 30 MINUTE, true) AS starts FROM r
), s AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY "key" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT decode("key") AS device, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS records
FROM s GROUP BY "key", session
