-- Per topic: messages, tombstones, empty bodies, byte totals.
SELECT topic,
       count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(*) FILTER (WHERE octet_length(value) = 0)::BIGINT AS empty,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       max(octet_length(value))::BIGINT AS max_bytes,
       (sum(octet_length(value)) / nullif(count(value), 0))::DOUBLE AS mean_bytes
FROM beacon_messages GROUP BY topic
