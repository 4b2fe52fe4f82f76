-- Per partition: runs by status, last successful end and time, rows written.
SELECT topic, "partition",
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       max(to_offset) FILTER (WHERE status = 'succeeded') AS last_success_end,
       max(finished_at) FILTER (WHERE status = 'succeeded') AS last_success_at,
       sum(rows_written) FILTER (WHERE status = 'succeeded')::BIGINT AS rows_written
FROM backup_runs GROUP BY ALL
