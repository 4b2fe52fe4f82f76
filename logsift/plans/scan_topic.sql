-- Every stored record of topic payments, once per (topic, partition, offset).
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value"
FROM records
WHERE topic = 'payments'
