-- Per succeeded run: distinct stored offsets in its range against the rows it wrote.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
s AS (SELECT * FROM backup_runs WHERE status = 'succeeded'),
e AS (
  SELECT s.run_id, count(o."offset") AS expected
  FROM s LEFT JOIN o ON o.topic = s.topic AND o."partition" = s."partition"
       AND o."offset" >= s.from_offset AND o."offset" < s.to_offset
  GROUP BY s.run_id
)
SELECT s.run_id, e.expected, s.rows_written, coalesce(s.rows_written = e.expected, false) AS matches
FROM s JOIN e USING (run_id)
