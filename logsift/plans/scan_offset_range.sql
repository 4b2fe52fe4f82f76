-- user-profiles: partition 0 whole, partition 1 from 500, partition 2 up to 2000.
WITH b AS (
  SELECT "partition", min("offset") AS lo, max("offset") + 1 AS hi
  FROM records WHERE topic = 'user-profiles' GROUP BY "partition"
), r AS (
  SELECT b."partition",
         CASE b."partition" WHEN 0 THEN lo WHEN 1 THEN 500 WHEN 2 THEN lo END AS s,
         CASE b."partition" WHEN 0 THEN hi WHEN 1 THEN hi WHEN 2 THEN 2000 END AS e
  FROM b WHERE b."partition" IN (0, 1, 2)
)
SELECT DISTINCT ON (topic, x."partition", "offset") topic, x."partition", "offset", "timestamp", "key", "value"
FROM records x JOIN r ON x."partition" = r."partition"
WHERE x.topic = 'user-profiles' AND "offset" >= r.s AND "offset" < r.e
