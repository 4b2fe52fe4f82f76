-- Rows of partition 0 of device-telemetry (copies kept).
SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'device-telemetry' AND "partition" = 0
