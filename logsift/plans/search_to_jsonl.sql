-- device-telemetry partition 3 records keyed exactly sensor-hub-01.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'device-telemetry' AND "partition" = 3 AND regexp_matches(decode("key"), '^sensor-hub-01$')
