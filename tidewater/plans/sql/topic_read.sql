-- Every message of both topics, all seven columns unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM beacon_messages
