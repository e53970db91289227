-- Per partition of beacon-raw: log messages, landed, missing, duplicate and orphan positions.
WITH log AS (SELECT topic, "partition", "offset" FROM beacon_messages WHERE topic = 'beacon-raw'),
held AS (SELECT topic, "partition", "offset", count(*) AS n FROM landed_raw GROUP BY ALL),
b AS (SELECT coalesce(l.topic, h.topic) AS topic, coalesce(l."partition", h."partition") AS "partition",
             l.topic IS NOT NULL AS in_log, h.n
      FROM log l FULL OUTER JOIN held h
        ON l.topic = h.topic AND l."partition" = h."partition" AND l."offset" = h."offset"),
p AS (SELECT topic, "partition",
             count(*) FILTER (WHERE in_log)::BIGINT AS log_messages,
             count(*) FILTER (WHERE in_log AND n IS NOT NULL)::BIGINT AS landed_positions,
             coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
             count(*) FILTER (WHERE NOT in_log)::BIGINT AS orphan_positions
      FROM b GROUP BY topic, "partition")
SELECT topic, "partition", log_messages, landed_positions, log_messages - landed_positions AS missing,
       duplicate_rows, orphan_positions,
       CASE WHEN log_messages = 0 THEN NULL ELSE landed_positions / log_messages END::DOUBLE AS landed_fraction
FROM p
