-- The landing table's rows, unchanged, repeats included.
SELECT topic, "partition", "offset", value, batch_id, landed_at FROM landed_raw
