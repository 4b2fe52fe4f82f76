-- payments records on which the 2026-03-10 seek and the plain time filter disagree.
WITH b AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00') AS s,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-11 00:00:00+00'),
                  max("offset") + 1) AS e
  FROM records WHERE topic = 'payments' GROUP BY "partition"
), r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
         FROM records WHERE topic = 'payments'),
f AS (
  SELECT r.*, coalesce(r."offset" >= b.s AND r."offset" < b.e, false) AS in_seek,
         r."timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND r."timestamp" < TIMESTAMPTZ '2026-03-11 00:00:00+00' AS in_filter
  FROM r JOIN b USING ("partition")
)
SELECT topic, "partition", "offset", "timestamp", CASE WHEN in_seek THEN 'seek_only' ELSE 'filter_only' END AS side
FROM f WHERE in_seek <> in_filter
