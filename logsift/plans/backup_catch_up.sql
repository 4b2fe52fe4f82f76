-- One run per partition that is behind when the gap fits in one run of 100000 offsets.
WITH done AS (
  SELECT topic, "partition", max(to_offset) AS d FROM backup_runs WHERE status = 'succeeded' GROUP BY ALL
), e AS (
  SELECT topic, "partition", log_end_offset AS e FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_end_offset DESC) AS rn
    FROM partition_offsets) WHERE rn = 1
), s AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM records GROUP BY ALL),
b AS (
  SELECT topic, "partition", coalesce(d, lo) AS r, coalesce(e, hi) AS e
  FROM s LEFT JOIN done USING (topic, "partition") LEFT JOIN e USING (topic, "partition")
), runs AS (
  SELECT topic, "partition", r + k * 100000 AS from_offset, least(r + (k + 1) * 100000, e) AS to_offset
  FROM b, LATERAL (SELECT unnest(range(0, CAST(ceil((e - r) / 100000.0) AS BIGINT))) AS k)
  WHERE e > r
)
SELECT runs.topic, runs."partition", from_offset, to_offset,
       (SELECT count(DISTINCT o."offset") FROM records o WHERE o.topic = runs.topic AND o."partition" = runs."partition"
        AND o."offset" >= from_offset AND o."offset" < to_offset) AS rows_written
FROM runs
