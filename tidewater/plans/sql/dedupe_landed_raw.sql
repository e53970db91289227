-- One row per landed position: latest landing, then greatest batch, then greatest value.
SELECT topic, "partition", "offset", value, batch_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                               ORDER BY landed_at DESC, batch_id DESC, value DESC NULLS LAST) AS rn
  FROM landed_raw) WHERE rn = 1
