-- Sessions per device key: a new one after more than 30 minutes of silence.
WITH m AS (SELECT key, "timestamp", topic, "partition", "offset" FROM beacon_messages WHERE key IS NOT NULL),
l AS (SELECT *, lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset") AS prev
      FROM m),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM l)
SELECT decode(key) AS device, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*)::BIGINT AS messages
FROM s GROUP BY key, sid
