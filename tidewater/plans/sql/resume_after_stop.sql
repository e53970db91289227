-- Every message exactly once: position and raw bytes.
SELECT topic, "partition", "offset", value FROM beacon_messages
