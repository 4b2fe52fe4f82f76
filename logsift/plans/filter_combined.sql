-- audit-events rows of partition 1 with a non-null key (the empty pattern matches any key).
SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'audit-events' AND "key" IS NOT NULL AND "partition" = 1
