-- Per topic and header key: entries, records having it, entries with a null value.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers
           FROM records WHERE headers IS NOT NULL),
e AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM r)
SELECT topic, h."key" AS header_key, count(*) AS occurrences,
       count(DISTINCT ("partition", "offset")) AS records,
       count(*) FILTER (WHERE h."value" IS NULL) AS null_values
FROM e GROUP BY ALL
