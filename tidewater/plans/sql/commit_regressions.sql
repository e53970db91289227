-- Commits whose offset is below the one committed just before them.
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset
           FROM consumer_offsets),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset
      FROM d)
SELECT group_id, topic, "partition", committed_at, previous_offset, committed_offset
FROM p WHERE committed_offset < previous_offset
