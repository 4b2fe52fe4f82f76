-- Records whose key or value is not well-formed UTF-8.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         "key" IS NOT NULL AND try(decode("key")) IS NULL AS bad_key,
         "value" IS NOT NULL AND try(decode("value")) IS NULL AS bad_value,
         octet_length("value")::INTEGER AS value_bytes
  FROM records
)
SELECT * FROM r WHERE bad_key OR bad_value
