-- Epoch seconds and yyyyMMdd_HHmmss_ffffff label of each message time (UTC).
SELECT topic, "partition", "offset",
       floor(epoch_us("timestamp") / 1000000)::BIGINT AS epoch_seconds,
       strftime(("timestamp" AT TIME ZONE 'UTC'), '%Y%m%d_%H%M%S_%f') AS label
FROM beacon_messages
