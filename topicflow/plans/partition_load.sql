-- Size, offset range and time range of every partition of both topics.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length("value") AS size
  FROM (SELECT * FROM txn_topic UNION ALL SELECT * FROM visit_topic)
), p AS (
  SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE size IS NULL) AS null_values,
         coalesce(sum(size), 0)::BIGINT AS value_bytes, max(size)::INTEGER AS max_value_bytes,
         min("offset") AS first_offset, max("offset") AS last_offset,
         min("timestamp") AS min_ts, max("timestamp") AS max_ts
  FROM m GROUP BY ALL
)
SELECT *, messages::DOUBLE / sum(messages) OVER (PARTITION BY topic) AS share FROM p
