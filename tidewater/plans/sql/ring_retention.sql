-- The newest 100 count batches of 5,000 per partition, each in slot batch_no mod 100.
WITH n AS (
  SELECT topic, "partition", "offset",
         (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 5000 AS batch_no
  FROM beacon_messages),
b AS (
  SELECT topic, "partition", batch_no, count(*)::BIGINT AS rows,
         min("offset") AS first_offset, max("offset") AS last_offset,
         max(batch_no) OVER (PARTITION BY topic, "partition") AS newest
  FROM n GROUP BY topic, "partition", batch_no)
SELECT topic, "partition", batch_no::BIGINT AS batch_no, (batch_no % 100)::INTEGER AS slot,
       rows, first_offset, last_offset
FROM b WHERE batch_no > newest - 100
