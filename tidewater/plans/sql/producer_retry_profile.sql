-- Retried messages per topic and key: copies beyond the first and the longest first-to-last delay.
WITH c AS (
  SELECT topic, key, value, count(*) AS copies,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS delay
  FROM beacon_messages WHERE value IS NOT NULL GROUP BY topic, key, value HAVING count(*) > 1)
SELECT topic, decode(key) AS key, count(*)::BIGINT AS retried_messages,
       sum(copies - 1)::BIGINT AS extra_copies, max(delay)::DOUBLE AS max_retry_delay_seconds
FROM c GROUP BY topic, key
