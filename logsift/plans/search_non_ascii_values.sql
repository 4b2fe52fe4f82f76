-- user-profiles records whose value holds a character above U+007F.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'user-profiles' AND regexp_matches(decode("value"), '[^\x00-\x7F]')
