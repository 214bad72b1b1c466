-- First offset per partition from which every message created at or after 2026-03-06 UTC is re-read.
SELECT "partition",
       coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00'),
                max("offset") + 1) AS "offset"
FROM txn_topic GROUP BY 1
