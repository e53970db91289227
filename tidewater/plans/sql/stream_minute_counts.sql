-- Messages, keyed messages and distinct keys per topic and UTC minute.
SELECT topic, date_trunc('minute', "timestamp") AS window_start, count(*)::BIGINT AS messages,
       count(key)::BIGINT AS keyed, count(DISTINCT key)::BIGINT AS distinct_keys
FROM beacon_messages GROUP BY topic, window_start
