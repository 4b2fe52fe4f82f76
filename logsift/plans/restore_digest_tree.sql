-- Equal records that the source log and the restored one don't hold equally often.
WITH s AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "timestamp", "key", "value", 1 AS a, 0 AS b
  FROM records WHERE topic IN (SELECT topic FROM restored_records)
), r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "timestamp", "key", "value", 0 AS a, 1 AS b FROM restored_records
)
SELECT topic, "partition", "timestamp", "key", "value", sum(a)::BIGINT AS source_records, sum(b)::BIGINT AS restored_records
FROM (SELECT * FROM s UNION ALL SELECT * FROM r) GROUP BY ALL HAVING sum(a) <> sum(b)
