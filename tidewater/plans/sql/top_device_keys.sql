-- The 20 busiest keys per topic; rank is 1 + keys with more messages, so ties stay.
WITH c AS (SELECT topic, key, count(*)::BIGINT AS messages FROM beacon_messages
           WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, rank() OVER (PARTITION BY topic ORDER BY messages DESC) AS rnk FROM c)
SELECT topic, decode(key) AS key, messages, rnk::INTEGER AS rank FROM r WHERE rnk <= 20
