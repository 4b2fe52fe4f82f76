-- Per topic partition over distinct records: counts, extents, null keys, tombstones, bytes.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       count(*) FILTER (WHERE octet_length("value") = 0) AS empty_values,
       coalesce(sum(octet_length("value")), 0)::BIGINT AS value_bytes
FROM r GROUP BY topic, "partition"
