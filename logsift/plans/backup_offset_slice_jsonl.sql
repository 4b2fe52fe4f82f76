-- audit-events offsets [lowest + 100, lowest + 1000) of every partition.
WITH b AS (
  SELECT "partition", min("offset") AS lo FROM records WHERE topic = 'audit-events' GROUP BY "partition"
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records x JOIN b ON x."partition" = b."partition"
WHERE x.topic = 'audit-events' AND "offset" >= b.lo + 100 AND "offset" < b.lo + 1000
