SELECT series_id, ts, value, CASE WHEN month = DATE '2026-06-01' THEN 'current' ELSE 'last' END AS segment
FROM recent_latest WHERE value IS NOT NULL
