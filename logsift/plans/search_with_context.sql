-- app-logs records holding 'payment failed', with the three stored records on either side.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         decode("key") AS "key", decode("value") AS "value"
  FROM records WHERE topic = 'app-logs'
), n AS (
  SELECT *, coalesce(contains("value", 'payment failed'), false) AS is_match,
         row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS i
  FROM r
), s AS (
  SELECT * FROM n WHERE EXISTS (
    SELECT 1 FROM n m WHERE m.is_match AND m."partition" = n."partition" AND m.i BETWEEN n.i - 3 AND n.i + 3)
), b AS (
  SELECT *, i - row_number() OVER (PARTITION BY "partition" ORDER BY i) AS block FROM s
)
SELECT topic, "partition", "offset", "timestamp", "key", "value", is_match,
       min("offset") OVER (PARTITION BY "partition", block) AS block_start
FROM b
