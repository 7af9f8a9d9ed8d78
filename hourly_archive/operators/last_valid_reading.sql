SELECT series_id, max(ts) AS ts, arg_max(value, ts) AS value FROM recent_latest
WHERE month = DATE '2026-06-01' AND CAST(ts AS DATE) = DATE '2026-06-18' AND value IS NOT NULL
GROUP BY series_id
