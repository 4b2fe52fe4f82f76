-- Devices without a report for over 24 hours, up to their next one or to the newest record of the topic.
WITH r AS (
  SELECT "key", "timestamp", lead("timestamp") OVER (PARTITION BY "key" ORDER BY "timestamp") AS following
  FROM (SELECT DISTINCT "key", "timestamp" FROM records WHERE topic = 'device-telemetry' AND "key" IS NOT NULL)
)
SELECT decode("key") AS device, "timestamp" AS silent_since, following AS resumed_at FROM r
WHERE coalesce(following, (SELECT max("timestamp") FROM records WHERE topic = 'device-telemetry')) - "timestamp" > INTERVAL 24 HOUR
