SELECT series_id, ts, value, tier, TIMESTAMP '1970-01-01 00:00:00' AS fetched_at FROM clean
UNION ALL
SELECT series_id, ts, value, tier, fetched_at FROM readings WHERE value IS NOT NULL
