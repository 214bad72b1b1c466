-- Messages repeating an earlier message's payload and create time, with the original's position.
WITH m AS (SELECT DISTINCT "partition", "offset", "value", "timestamp" FROM txn_topic WHERE "value" IS NOT NULL),
g AS (SELECT *, min({'p': "partition", 'o': "offset"}) OVER (PARTITION BY "value", "timestamp") AS f FROM m)
SELECT "partition", "offset", f.p AS first_partition, f.o AS first_offset
FROM g WHERE NOT (f.p = "partition" AND f.o = "offset")
