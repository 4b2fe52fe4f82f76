-- app-logs records with ERROR followed later by a stack frame line.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'app-logs' AND regexp_matches(decode("value"), '(?s)ERROR.*\n\s+at ')
