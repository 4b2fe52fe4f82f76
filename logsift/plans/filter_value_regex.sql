-- app-logs rows whose value contains a match of (?i)fail(ed)?\b (copies kept).
SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'app-logs' AND regexp_matches(decode("value"), '(?i)fail(ed)?\b')
