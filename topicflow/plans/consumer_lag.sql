-- Unread stored messages per group, topic and partition.
WITH pos AS (
  SELECT group_id, topic, "partition", arg_max("offset", {'t': committed_at, 'o': "offset"}) AS position,
         max(committed_at) AS last_commit
  FROM group_commits GROUP BY ALL
), stored AS (
  SELECT DISTINCT topic, "partition", "offset" FROM txn_topic
  UNION SELECT DISTINCT topic, "partition", "offset" FROM visit_topic
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM stored GROUP BY ALL
)
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset,
       (SELECT count(*) FROM stored s
        WHERE s.topic = p.topic AND s."partition" = p."partition" AND s."offset" >= p.position) AS lag,
       p.last_commit
FROM pos p LEFT JOIN ends e USING (topic, "partition")
