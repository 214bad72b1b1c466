-- Resume position, number of commits and backward moves per group, topic and partition.
WITH c AS (
  SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, "offset") AS prev
  FROM group_commits
)
SELECT group_id, topic, "partition",
       arg_max("offset", {'t': committed_at, 'o': "offset"}) AS position,
       count(*) AS commits, count(*) FILTER (WHERE "offset" < prev) AS resets
FROM c GROUP BY ALL
