-- Each of the two sinks holds every beacon-raw message once.
SELECT s.sink, count(*)::BIGINT AS messages, count(DISTINCT ("partition", "offset"))::BIGINT AS distinct_positions
FROM beacon_messages, (VALUES ('a'), ('b')) AS s(sink)
WHERE topic = 'beacon-raw' GROUP BY s.sink
