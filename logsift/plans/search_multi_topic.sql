-- payments and audit-events records whose value matches (?i)delete|refund.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records
WHERE topic IN ('payments', 'audit-events', 'no-such-topic')
  AND regexp_matches(decode("value"), '(?i)delete|refund')
