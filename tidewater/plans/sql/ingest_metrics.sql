-- Records, seconds and throughput per landing job from its progress log.
WITH once AS (
  SELECT query_name, sum(rows_once) AS records_once FROM (
    SELECT query_name, batch_id, arg_max(num_input_rows, (trigger_at, run_id)) AS rows_once
    FROM batch_progress GROUP BY query_name, batch_id) GROUP BY query_name),
t AS (SELECT query_name, count(*)::BIGINT AS batches, sum(num_input_rows)::BIGINT AS records,
             sum(duration_ms) / 1000.0 AS seconds
      FROM batch_progress GROUP BY query_name)
SELECT t.query_name, batches, records, records_once::BIGINT AS records_once, seconds::DOUBLE AS seconds,
       (records / nullif(seconds, 0))::DOUBLE AS records_per_second,
       (seconds / nullif(records, 0))::DOUBLE AS seconds_per_record
FROM t JOIN once USING (query_name)
