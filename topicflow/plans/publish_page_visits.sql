-- Valid page-visit records as keyed messages, offsets numbered by seq within each partition.
WITH routed AS (
  SELECT *,
    CASE
      WHEN ip IS NULL THEN NULL
      WHEN strpos(ip, '.') = 0 OR (starts_with(ip, '.') AND strpos(substr(ip, 2), '.') = 0) THEN 0
      WHEN regexp_full_match(reverse(split_part(reverse(ip), '.', 1)), '[+-]?[0-9]+')
           AND TRY_CAST(reverse(split_part(reverse(ip), '.', 1)) AS INTEGER) % 5 >= 0
        THEN TRY_CAST(reverse(split_part(reverse(ip), '.', 1)) AS INTEGER) % 5
    END AS p
  FROM (SELECT DISTINCT seq, ts_ms, site, ip FROM visit_records)
)
SELECT seq, encode(ip) AS "key", encode(ts_ms::VARCHAR || ',' || site || ',' || ip) AS "value",
       p AS "partition", row_number() OVER (PARTITION BY p ORDER BY seq) - 1 AS "offset"
FROM routed
WHERE ts_ms IS NOT NULL AND site IS NOT NULL AND p IS NOT NULL
