-- Per consumer group and restored partition: the lowest unread offset of the restored log.
WITH c AS (
  SELECT DISTINCT ON (consumer_group, topic, "partition") consumer_group, topic, "partition", committed_offset
  FROM consumer_offsets ORDER BY consumer_group, topic, "partition", committed_at DESC, committed_offset DESC
), s AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM records WHERE topic IN (SELECT topic FROM restored_records)
), n AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM restored_records
), last_equal AS (
  SELECT n.topic, n."partition", n."offset", max(s."offset") AS last_offset
  FROM n LEFT JOIN s ON s.topic = n.topic AND s."partition" = n."partition" AND s."timestamp" = n."timestamp"
    AND s."key" IS NOT DISTINCT FROM n."key" AND s."value" IS NOT DISTINCT FROM n."value"
  GROUP BY ALL
), missing AS (
  SELECT s.topic, s."partition", s."offset" FROM s WHERE NOT EXISTS (
    SELECT 1 FROM n WHERE s.topic = n.topic AND s."partition" = n."partition" AND s."timestamp" = n."timestamp"
      AND s."key" IS NOT DISTINCT FROM n."key" AND s."value" IS NOT DISTINCT FROM n."value")
), judged AS (
  SELECT c.*, e."offset", coalesce(e.last_offset < c.committed_offset, false) AS is_read
  FROM c JOIN last_equal e USING (topic, "partition")
), resumed AS (
  SELECT consumer_group, topic, "partition", committed_offset,
         coalesce(min("offset") FILTER (WHERE NOT is_read), max("offset") + 1) AS resume_offset
  FROM judged GROUP BY ALL
)
SELECT consumer_group, topic, "partition", committed_offset, resume_offset,
       (SELECT count(*) FROM judged j WHERE j.consumer_group = r.consumer_group AND j.topic = r.topic
          AND j."partition" = r."partition" AND j.is_read AND j."offset" > r.resume_offset) AS repeated,
       (SELECT count(*) FROM missing m WHERE m.topic = r.topic AND m."partition" = r."partition"
          AND m."offset" >= r.committed_offset) AS lost
FROM resumed r
