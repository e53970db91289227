-- Least-squares duration_ms = intercept_ms + ms_per_row * num_input_rows per job.
SELECT query_name, count(*)::BIGINT AS batches,
       regr_intercept(duration_ms, num_input_rows) AS intercept_ms,
       regr_slope(duration_ms, num_input_rows) AS ms_per_row,
       regr_r2(duration_ms, num_input_rows) AS r2
FROM batch_progress WHERE num_input_rows > 0
GROUP BY query_name HAVING count(DISTINCT num_input_rows) >= 2
