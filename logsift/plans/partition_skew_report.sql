-- Per topic: partitions, records, largest and smallest partition, max over mean.
WITH p AS (
  SELECT topic, "partition", count(DISTINCT "offset") AS n FROM records GROUP BY ALL
)
SELECT topic, count(*) AS partitions, sum(n)::BIGINT AS records, max(n) AS max_partition_records,
       min(n) AS min_partition_records, max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
