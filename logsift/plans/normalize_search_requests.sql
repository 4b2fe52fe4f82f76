-- Defaults and canonical case for each request.
SELECT request_id, coalesce(lower(format), 'raw') AS format, coalesce(lower("out"), 'console') AS "out",
       coalesce(limit_rows, 50)::INTEGER AS limit_rows, coalesce(from_offset, 'earliest') AS from_offset,
       coalesce(to_offset, 'latest') AS to_offset, from_ts IS NOT NULL AS start_by_time,
       to_ts IS NOT NULL AS end_by_time
FROM search_requests
