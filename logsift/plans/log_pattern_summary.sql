-- First lines of app-logs with numbers, times and ids written as '#', counted per pattern.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "timestamp", decode("value") AS v
  FROM records WHERE topic = 'app-logs' AND "value" IS NOT NULL
), l AS (
  SELECT "partition", "timestamp", trim(split_part(replace(v, chr(13) || chr(10), chr(10)), chr(10), 1), ' ' || chr(9)) AS line FROM r
)
SELECT regexp_replace(line, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern, count(*) AS records,
       count(DISTINCT "partition") AS partitions, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM l GROUP BY 1
