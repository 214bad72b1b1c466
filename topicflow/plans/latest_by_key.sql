-- Last-written page-visit message per key, by (timestamp, partition, offset).
WITH w AS (
  SELECT "key", arg_max({'value': "value", 'ts': "timestamp", 'p': "partition", 'o': "offset"},
                        {'ts': "timestamp", 'p': "partition", 'o': "offset"}) AS m
  FROM visit_topic WHERE "key" IS NOT NULL GROUP BY "key"
)
SELECT "key", m."value" AS "value", m.ts AS "timestamp", m.p AS "partition", m.o AS "offset" FROM w
