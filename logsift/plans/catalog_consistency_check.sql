-- Topics in the catalog or the records, and how the two agree.
WITH s AS (
  SELECT topic, count(DISTINCT "partition") AS partitions,
         count(*) AS records
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM records) GROUP BY topic
), c AS (SELECT DISTINCT ON (topic) topic, lower(trim(payload_format)) AS format FROM topics)
SELECT coalesce(c.topic, s.topic) AS topic, c.topic IS NOT NULL AS in_catalog, s.topic IS NOT NULL AS has_records,
       coalesce(s.partitions, 0)::BIGINT AS partitions, coalesce(s.records, 0)::BIGINT AS records, c.format
FROM c FULL OUTER JOIN s ON c.topic = s.topic
