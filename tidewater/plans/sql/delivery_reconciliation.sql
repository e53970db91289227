-- Messages with and without a successful receipt, orphan receipts and failures per topic.
WITH good AS (SELECT DISTINCT topic, "partition", "offset" FROM delivery_receipts
              WHERE error IS NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL),
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM beacon_messages),
topics AS (SELECT topic FROM beacon_messages UNION SELECT topic FROM delivery_receipts),
m AS (SELECT p.topic, count(*) AS messages, count(g.topic) AS receipted
      FROM pos p LEFT JOIN good g USING (topic, "partition", "offset") GROUP BY p.topic),
o AS (SELECT g.topic, count(*) AS orphan_receipts FROM good g
      WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.topic = g.topic AND p."partition" = g."partition"
                          AND p."offset" = g."offset") GROUP BY g.topic),
f AS (SELECT topic, count(*) AS failures FROM (SELECT DISTINCT * FROM delivery_receipts
                                               WHERE error IS NOT NULL) GROUP BY topic)
SELECT t.topic, coalesce(m.messages, 0)::BIGINT AS messages,
       coalesce(m.receipted, 0)::BIGINT AS receipted,
       (coalesce(m.messages, 0) - coalesce(m.receipted, 0))::BIGINT AS unreceipted,
       coalesce(o.orphan_receipts, 0)::BIGINT AS orphan_receipts,
       coalesce(f.failures, 0)::BIGINT AS failures
FROM topics t LEFT JOIN m USING (topic) LEFT JOIN o USING (topic) LEFT JOIN f USING (topic)
