-- audit-events records whose value contains "action":"delete".
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'audit-events' AND regexp_matches(decode("value"), '"action":"delete"')
