-- Every record of user-profiles once.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'user-profiles'
