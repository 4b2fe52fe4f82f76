-- The archive without the values of keys whose latest record in a compacted topic is a tombstone.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM records
), p AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key", "partition" ORDER BY "offset" DESC) AS rn
  FROM r WHERE "key" IS NOT NULL AND topic IN (SELECT topic FROM topics WHERE cleanup_policy = 'compact')
), d AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC) AS rk
  FROM p WHERE rn = 1
)
SELECT r.topic, r."partition", r."offset", r."timestamp", r.timestamp_type, r."key", r."value", r.headers
FROM r LEFT JOIN d ON d.rk = 1 AND d."value" IS NULL AND d.topic = r.topic AND d."key" = r."key"
WHERE r."value" IS NULL OR d.topic IS NULL
