-- Complete count batches of 100,000 messages per partition; the tail is never emitted.
WITH n AS (
  SELECT topic, "partition", "offset",
         (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 100000 AS batch_no
  FROM beacon_messages)
SELECT topic, "partition", batch_no::BIGINT AS batch_no, count(*)::BIGINT AS rows,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM n GROUP BY topic, "partition", batch_no HAVING count(*) = 100000
