-- Newest message per key within each partition; a null value removes the key.
WITH w AS (
  SELECT "partition", "key", arg_max({'o': "offset", 'v': "value", 'ts': "timestamp"}, "offset") AS m
  FROM visit_topic WHERE "key" IS NOT NULL GROUP BY ALL
)
SELECT "partition", m.o AS "offset", "key", m.v AS "value", m.ts AS "timestamp" FROM w WHERE m.v IS NOT NULL
