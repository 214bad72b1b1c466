-- Messages of the transaction topic each group has not read: committed groups plus a new group `fresh`.
WITH pos AS (
  SELECT group_id, "partition", arg_max("offset", {'t': committed_at, 'o': "offset"}) AS position
  FROM group_commits WHERE topic = 'shop_txns' GROUP BY ALL
), grp AS (
  SELECT DISTINCT group_id FROM group_commits WHERE topic = 'shop_txns' UNION SELECT 'fresh'
), msgs AS (SELECT DISTINCT "partition", "offset", "value" FROM txn_topic)
SELECT g.group_id, m."partition", m."offset", m."value"
FROM grp g CROSS JOIN msgs m
LEFT JOIN pos p ON p.group_id = g.group_id AND p."partition" = m."partition"
WHERE m."offset" >= coalesce(p.position, -1)
