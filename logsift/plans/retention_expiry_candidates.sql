-- Per partition of time-retained topics: records past retention and the oldest kept offset.
WITH now AS (SELECT max(observed_at) AS now FROM partition_offsets),
p AS (SELECT DISTINCT ON (topic) topic, retention_ms FROM topics WHERE cleanup_policy = 'delete' AND retention_ms > 0),
r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM records)
SELECT r.topic, r."partition",
       count(*) FILTER (WHERE epoch_ms(r."timestamp") < epoch_ms(now.now) - p.retention_ms) AS expired,
       min(r."offset") FILTER (WHERE epoch_ms(r."timestamp") >= epoch_ms(now.now) - p.retention_ms) AS oldest_kept_offset
FROM r JOIN p USING (topic), now
GROUP BY r.topic, r."partition"
