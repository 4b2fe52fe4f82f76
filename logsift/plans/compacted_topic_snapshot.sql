-- Latest value per key of compacted topics: highest offset per partition, then latest time.
WITH r AS (
  SELECT * FROM records WHERE "key" IS NOT NULL
    AND topic IN (SELECT topic FROM topics WHERE cleanup_policy = 'compact')
), p AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key", "partition" ORDER BY "offset" DESC) AS rn FROM r
), d AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC) AS rk
  FROM p WHERE rn = 1
)
SELECT topic, decode("key") AS "key", decode("value") AS "value", "partition", "offset"
FROM d WHERE rk = 1 AND "value" IS NOT NULL
