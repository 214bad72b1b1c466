-- The keyed table after one batch: latest amount per entity of the records (by seq) over the stored rows.
WITH batch AS (
  SELECT Entity AS entity, arg_max(Amount, seq) AS amount
  FROM (SELECT DISTINCT * FROM txn_records) WHERE Entity IS NOT NULL AND Amount IS NOT NULL
  GROUP BY 1
)
SELECT entity, amount FROM batch
UNION ALL
SELECT entity, amount FROM entity_amounts WHERE entity NOT IN (SELECT entity FROM batch)
