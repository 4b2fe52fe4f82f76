-- Newest snapshot per partition (ties: largest end) and the newest answered start.
WITH s AS (SELECT DISTINCT * FROM partition_offsets),
n AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_end_offset DESC) AS rn
  FROM s
), st AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, log_start_offset DESC) AS rn
  FROM s WHERE log_start_offset IS NOT NULL
)
SELECT n.topic, n."partition", n.observed_at, st.log_start_offset, n.log_end_offset
FROM n LEFT JOIN st ON n.topic = st.topic AND n."partition" = st."partition" AND st.rn = 1
WHERE n.rn = 1
