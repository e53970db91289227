-- One row per (topic, key, value) with its first position and copies; null values one row each.
WITH g AS (
  SELECT topic, "partition", "offset", key, value,
         row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY topic, key, value) AS copies
  FROM beacon_messages WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", key, value, copies::BIGINT AS copies FROM g WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", key, value, 1::BIGINT FROM beacon_messages WHERE value IS NULL
