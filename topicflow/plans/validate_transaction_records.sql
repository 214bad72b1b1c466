-- Transaction records with null required fields, listed in schema order.
SELECT seq, null_fields FROM (
  SELECT seq, list_filter([
      CASE WHEN Entity IS NULL THEN 'Entity' END, CASE WHEN Country IS NULL THEN 'Country' END,
      CASE WHEN Address IS NULL THEN 'Address' END, CASE WHEN PostCode IS NULL THEN 'PostCode' END,
      CASE WHEN Latitude IS NULL THEN 'Latitude' END, CASE WHEN Longitude IS NULL THEN 'Longitude' END,
      CASE WHEN Amount IS NULL THEN 'Amount' END, CASE WHEN Currency IS NULL THEN 'Currency' END],
      lambda x: x IS NOT NULL) AS null_fields
  FROM (SELECT DISTINCT * FROM txn_records)
) WHERE len(null_fields) > 0
