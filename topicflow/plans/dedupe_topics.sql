-- Each stored message of both topics once, with its number of stored copies.
SELECT topic, "partition", "offset", any_value("key") AS "key", any_value("value") AS "value",
       any_value("timestamp") AS "timestamp", count(*) AS copies
FROM (SELECT * FROM txn_topic UNION ALL SELECT * FROM visit_topic)
GROUP BY ALL
