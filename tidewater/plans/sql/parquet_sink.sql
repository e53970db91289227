-- Every message, all seven columns, as written and read back.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM beacon_messages
