-- Page-visit records as text messages keyed by address; null fields make a record unencodable.
SELECT seq,
       CASE WHEN ok THEN encode(ip) END AS "key",
       CASE WHEN ok THEN encode(ts_ms::VARCHAR || ',' || site || ',' || ip) END AS "value",
       ok
FROM (SELECT DISTINCT seq, ts_ms, site, ip,
             ts_ms IS NOT NULL AND site IS NOT NULL AND ip IS NOT NULL AS ok
      FROM visit_records)
