-- payments rows whose key contains a match of ^acct-0 (copies kept).
SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic = 'payments' AND regexp_matches(decode("key"), '^acct-0')
