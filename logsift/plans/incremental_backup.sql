-- Records from each partition's resume offset (last succeeded run end, else lowest stored) to the broker end.
WITH done AS (
  SELECT topic, "partition", max(to_offset) AS d FROM backup_runs WHERE status = 'succeeded' GROUP BY ALL
), e AS (
  SELECT topic, "partition", log_end_offset AS e FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_end_offset DESC) AS rn
    FROM partition_offsets) WHERE rn = 1
), s AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM records GROUP BY ALL)
SELECT DISTINCT ON (r.topic, r."partition", r."offset") r.topic, r."partition", r."offset", r."timestamp",
       decode(r."key", 'replace') AS "key", decode(r."value", 'replace') AS "value"
FROM records r JOIN s USING (topic, "partition") LEFT JOIN done USING (topic, "partition")
     LEFT JOIN e USING (topic, "partition")
WHERE r."offset" >= coalesce(d, lo) AND r."offset" < coalesce(e, hi)
