-- Messages and bytes per partition, with share and ratio to the topic mean.
WITH p AS (
  SELECT topic, "partition", count(*)::BIGINT AS messages,
         coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
  FROM beacon_messages GROUP BY topic, "partition")
SELECT topic, "partition", messages, bytes,
       messages / sum(messages) OVER (PARTITION BY topic) AS share,
       messages / avg(messages) OVER (PARTITION BY topic) AS ratio_to_mean
FROM p
