-- Per partition and hour of March 2026: lowest offset timestamped at or after the hour.
WITH p AS (SELECT DISTINCT topic, "partition" FROM records),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-03-31 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour)
SELECT * FROM (
  SELECT p.topic, p."partition", h.hour,
         (SELECT min(r."offset") FROM records r
          WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."timestamp" >= h.hour) AS seek_offset
  FROM p, h
) WHERE seek_offset IS NOT NULL
