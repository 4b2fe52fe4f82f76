-- One row per stored record with every stored column.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", timestamp_type,
       "key", "value", headers
FROM records
