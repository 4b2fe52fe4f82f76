-- Spans of consecutive stored offsets that no succeeded run covered.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
c AS (
  SELECT o.*, EXISTS (SELECT 1 FROM backup_runs s WHERE s.status = 'succeeded' AND s.topic = o.topic
                      AND s."partition" = o."partition" AND o."offset" >= s.from_offset
                      AND o."offset" < s.to_offset) AS covered
  FROM o
), l AS (
  SELECT *, sum(covered::INT) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS span FROM c
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM l WHERE NOT covered GROUP BY topic, "partition", span
