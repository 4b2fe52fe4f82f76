-- Two to five neighbouring messages of a service, at least once per 100 of its records.
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode("value") AS v FROM records WHERE topic = 'app-logs' AND "value" IS NOT NULL
), p AS (
  SELECT "partition", "offset", regexp_replace(trim(split_part(replace(v, chr(13) || chr(10), chr(10)), chr(10), 1), ' ' || chr(9)),
                                               '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern FROM r
), n AS (
  SELECT *, regexp_extract(pattern, '\[svc-([a-z]+)\]', 1) AS service FROM p
), l AS (
  SELECT service, list(pattern) OVER (PARTITION BY "partition", service ORDER BY "offset" ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
  FROM n WHERE service <> ''
), c AS (
  SELECT service, ahead[1:k] AS patterns, count(*) AS occurrences FROM l, range(2, 6) t(k) WHERE len(ahead) >= k GROUP BY 1, 2
)
SELECT service, patterns, occurrences FROM c
WHERE occurrences * 100 >= (SELECT count(*) FROM l WHERE l.service = c.service)
