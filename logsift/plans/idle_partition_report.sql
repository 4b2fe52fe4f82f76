-- Partitions whose newest record is over 24 hours older than their topic's newest.
WITH p AS (SELECT topic, "partition", max("timestamp") AS last_ts FROM records GROUP BY ALL),
t AS (SELECT *, max(last_ts) OVER (PARTITION BY topic) AS topic_last_ts FROM p)
SELECT topic, "partition", last_ts, topic_last_ts,
       ((epoch_us(topic_last_ts) - epoch_us(last_ts)) // 3600000000)::BIGINT AS idle_hours
FROM t WHERE epoch_us(topic_last_ts) - epoch_us(last_ts) > 24 * 3600000000
