-- payments records with a retry header of value 2 or 3, and the first such value.
WITH h AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value",
         list_filter(headers, lambda x: x."key" = 'retry' AND x."value" IS NOT NULL
                                 AND regexp_matches(decode(x."value"), '^[23]$')) AS hits
  FROM records WHERE topic = 'payments' AND headers IS NOT NULL
)
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value",
       decode(hits[1]."value") AS header_value
FROM h WHERE len(hits) > 0
