-- Records timestamped below the greatest timestamp of a lower offset.
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM records),
m AS (SELECT *, max(epoch_ms("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ms FROM o)
SELECT topic, "partition", "offset", "timestamp", prev_ms - epoch_ms("timestamp") AS lateness_ms
FROM m WHERE prev_ms > epoch_ms("timestamp")
