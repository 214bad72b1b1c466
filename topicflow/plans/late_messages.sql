-- Transaction messages created before a message stored earlier in their partition.
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM txn_topic),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM w WHERE "timestamp" < prior_max
