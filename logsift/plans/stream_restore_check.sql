-- payments records without an equal one in the restored copy.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM records s WHERE topic = 'payments' AND NOT EXISTS (
  SELECT 1 FROM restored_records c WHERE c.topic = s.topic AND c."partition" = s."partition" AND c."timestamp" = s."timestamp"
    AND c."key" IS NOT DISTINCT FROM s."key" AND c."value" IS NOT DISTINCT FROM s."value")
