-- Holes between consecutive distinct stored offsets.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
