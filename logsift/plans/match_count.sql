-- Distinct app-logs records whose value contains ERROR.
SELECT count(*) AS matches
FROM (SELECT DISTINCT topic, "partition", "offset" FROM records
      WHERE topic = 'app-logs' AND regexp_matches(decode("value"), 'ERROR'))
