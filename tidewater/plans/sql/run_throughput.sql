-- Throughput of every start of every landing job.
SELECT query_name, run_id, min(trigger_at) AS first_trigger, max(trigger_at) AS last_trigger,
       count(*)::BIGINT AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       sum(num_input_rows)::BIGINT AS records, (sum(duration_ms) / 1000.0)::DOUBLE AS seconds,
       (sum(num_input_rows) / nullif(sum(duration_ms) / 1000.0, 0))::DOUBLE AS records_per_second
FROM batch_progress GROUP BY query_name, run_id
