-- Distinct records matching ERROR|"status":"failed" per topic and UTC hour of record time.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp" FROM records
  WHERE "value" IS NOT NULL AND regexp_matches(decode("value", 'replace'), 'ERROR|"status":"failed"')
)
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '2000-01-01 00:00:00+00') AS hour,
       count(*) AS matches
FROM r GROUP BY ALL
