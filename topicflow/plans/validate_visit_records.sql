-- Page-visit records that cannot be published, with the reason.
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
SELECT seq, ip,
       CASE WHEN ts_ms IS NULL OR site IS NULL OR ip IS NULL THEN 'null_field' ELSE 'unroutable' END AS reason
FROM routed
WHERE ts_ms IS NULL OR site IS NULL OR ip IS NULL OR p IS NULL
