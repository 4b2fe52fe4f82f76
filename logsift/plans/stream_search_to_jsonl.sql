-- Distinct app-logs records whose value matches (?i)failed.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
       decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'app-logs' AND regexp_matches(decode("value"), '(?i)failed')
