-- The latest identical request submitted at most 15 minutes earlier (ties: lower id first).
SELECT r.request_id,
       (SELECT p.request_id FROM search_requests p
        WHERE p.topic IS NOT DISTINCT FROM r.topic AND p.from_ts IS NOT DISTINCT FROM r.from_ts
          AND p.to_ts IS NOT DISTINCT FROM r.to_ts AND p.from_offset IS NOT DISTINCT FROM r.from_offset
          AND p.to_offset IS NOT DISTINCT FROM r.to_offset AND p.key_regex IS NOT DISTINCT FROM r.key_regex
          AND p.value_regex IS NOT DISTINCT FROM r.value_regex AND p."partition" IS NOT DISTINCT FROM r."partition"
          AND p.format IS NOT DISTINCT FROM r.format AND p."out" IS NOT DISTINCT FROM r."out"
          AND p.out_path IS NOT DISTINCT FROM r.out_path AND p.limit_rows IS NOT DISTINCT FROM r.limit_rows
          AND (p.submitted_at < r.submitted_at OR (p.submitted_at = r.submitted_at AND p.request_id < r.request_id))
          AND r.submitted_at - p.submitted_at <= INTERVAL 15 MINUTE
        ORDER BY p.submitted_at DESC, p.request_id DESC LIMIT 1) AS resubmission_of
FROM search_requests r
