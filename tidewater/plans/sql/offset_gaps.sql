-- Runs of missing offsets between consecutive present offsets of a partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM beacon_messages),
p AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
