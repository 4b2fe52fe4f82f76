-- Failed payments with the newest ' ERROR ' line of app-logs in the 30 seconds up to each.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v
  FROM records WHERE topic IN ('payments', 'app-logs') AND "value" IS NOT NULL
), p AS (
  SELECT * FROM r WHERE topic = 'payments' AND regexp_matches(v, '(?i)"status"\s*:\s*"failed"')
), m AS (
  SELECT p."partition", p."offset", p."timestamp", p."key", e."partition" AS error_partition, e."offset" AS error_offset,
         e."timestamp" AS error_timestamp, e.v AS error,
         row_number() OVER (PARTITION BY p."partition", p."offset" ORDER BY e."timestamp" DESC, e."partition" DESC, e."offset" DESC) AS n
  FROM p LEFT JOIN r e ON e.topic = 'app-logs' AND contains(e.v, ' ERROR ')
       AND e."timestamp" BETWEEN p."timestamp" - INTERVAL 30 SECOND AND p."timestamp"
)
SELECT "partition", "offset", "timestamp", "key", error_partition, error_offset, error_timestamp, error FROM m WHERE n = 1
