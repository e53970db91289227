-- Delivered offsets and failures per topic and partition; identical log rows count once.
WITH r AS (SELECT DISTINCT * FROM delivery_receipts)
SELECT topic, "partition",
       count(DISTINCT "offset") FILTER (WHERE error IS NULL AND "offset" IS NOT NULL)::BIGINT AS delivered,
       min("offset") FILTER (WHERE error IS NULL AND "offset" IS NOT NULL) AS min_offset,
       max("offset") FILTER (WHERE error IS NULL AND "offset" IS NOT NULL) AS max_offset,
       count(*) FILTER (WHERE NOT (error IS NULL AND "offset" IS NOT NULL))::BIGINT AS failed
FROM r GROUP BY topic, "partition"
