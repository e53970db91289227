-- Message number per partition by offset, as batch of 5,000 and position in it.
WITH n AS (
  SELECT topic, "partition", "offset",
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS k
  FROM beacon_messages)
SELECT topic, "partition", "offset", (k // 5000)::BIGINT AS batch_no, (k % 5000)::INTEGER AS position FROM n
