-- Resume offset, log end and remaining messages per consumer group and partition.
WITH latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM consumer_offsets GROUP BY group_id, topic, "partition"),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM beacon_messages
         GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.resume_offset, e.log_end,
       CASE WHEN e.log_end IS NOT NULL THEN greatest(e.log_end - l.resume_offset, 0) END AS offset_lag,
       (SELECT count(*) FROM beacon_messages m
        WHERE m.topic = l.topic AND m."partition" = l."partition"
          AND m."offset" >= l.resume_offset)::BIGINT AS message_lag
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
