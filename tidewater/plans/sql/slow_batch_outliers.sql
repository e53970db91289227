-- Batches slower than their job's fit by more than three root-mean-square residuals.
WITH fit AS (
  SELECT query_name, regr_intercept(duration_ms, num_input_rows) AS a,
         regr_slope(duration_ms, num_input_rows) AS b
  FROM batch_progress WHERE num_input_rows > 0
  GROUP BY query_name HAVING count(DISTINCT num_input_rows) >= 2),
r AS (SELECT p.query_name, p.run_id, p.batch_id, p.duration_ms,
             f.a + f.b * p.num_input_rows AS predicted_ms,
             p.duration_ms - (f.a + f.b * p.num_input_rows) AS residual
      FROM batch_progress p JOIN fit f USING (query_name) WHERE p.num_input_rows > 0),
s AS (SELECT query_name, sqrt(avg(residual * residual)) AS sigma FROM r GROUP BY query_name)
SELECT r.query_name, run_id, batch_id, duration_ms, predicted_ms, residual / sigma AS z
FROM r JOIN s USING (query_name) WHERE sigma > 0 AND residual > 3 * sigma
