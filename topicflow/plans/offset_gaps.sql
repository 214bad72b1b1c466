-- Missing offset runs between each partition's smallest and largest stored offset.
WITH stored AS (
  SELECT DISTINCT topic, "partition", "offset" FROM txn_topic
  UNION SELECT DISTINCT topic, "partition", "offset" FROM visit_topic
), nxt AS (
  SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM stored
)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM nxt WHERE next_offset > "offset" + 1
