-- Offsets-for-times replay of 2025-03-05 to 2025-03-08 per partition.
WITH b AS (
  SELECT topic, "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-05 00:00:00+00') AS s,
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS e
  FROM beacon_messages GROUP BY topic, "partition")
SELECT m.topic, m."partition", m."offset", m."timestamp", m.value
FROM beacon_messages m JOIN b ON m.topic = b.topic AND m."partition" = b."partition"
WHERE b.s IS NOT NULL AND m."offset" >= b.s AND (b.e IS NULL OR m."offset" < b.e)
