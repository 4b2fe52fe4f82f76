-- Pairs of succeeded runs of one partition with overlapping offset ranges.
WITH s AS (SELECT * FROM backup_runs WHERE status = 'succeeded' AND from_offset < to_offset)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.topic, a."partition",
       greatest(a.from_offset, b.from_offset) AS overlap_from, least(a.to_offset, b.to_offset) AS overlap_to
FROM s a JOIN s b ON a.topic = b.topic AND a."partition" = b."partition" AND a.run_id < b.run_id
WHERE greatest(a.from_offset, b.from_offset) < least(a.to_offset, b.to_offset)
