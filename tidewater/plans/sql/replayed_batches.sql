-- Micro-batches that ran more than once.
SELECT query_name, batch_id, count(*)::BIGINT AS executions, count(DISTINCT run_id)::BIGINT AS runs,
       min(trigger_at) AS first_trigger, max(trigger_at) AS last_trigger,
       min(num_input_rows) = max(num_input_rows) AS same_input
FROM batch_progress GROUP BY query_name, batch_id HAVING count(*) > 1
