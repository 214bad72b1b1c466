-- Latest amount per entity of the complete transaction records, by seq.
SELECT Entity AS entity, arg_max(Amount, seq) AS amount
FROM (SELECT DISTINCT * FROM txn_records)
WHERE Entity IS NOT NULL AND Country IS NOT NULL AND Address IS NOT NULL AND PostCode IS NOT NULL
  AND Latitude IS NOT NULL AND Longitude IS NOT NULL AND Amount IS NOT NULL AND Currency IS NOT NULL
GROUP BY 1
