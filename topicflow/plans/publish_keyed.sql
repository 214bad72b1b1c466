-- Valid page-visit records appended to the stored visit topic: offsets continue each partition's end.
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
),
ends AS (SELECT "partition" AS p, max("offset") + 1 AS end_offset FROM visit_topic GROUP BY 1)
SELECT seq, encode(ip) AS "key", encode(ts_ms::VARCHAR || ',' || site || ',' || ip) AS "value",
       r.p AS "partition",
       coalesce(e.end_offset, 0) + row_number() OVER (PARTITION BY r.p ORDER BY seq) - 1 AS "offset"
FROM routed r LEFT JOIN ends e ON e.p = r.p
WHERE ts_ms IS NOT NULL AND site IS NOT NULL AND r.p IS NOT NULL
