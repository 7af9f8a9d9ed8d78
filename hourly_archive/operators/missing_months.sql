SELECT s.request_id, s.series_id, CAST(date_trunc('month', s.ts) AS DATE) AS month, count(*) AS n_missing
FROM spine s ANTI JOIN present p ON p.series_id = s.series_id AND p.ts = s.ts
GROUP BY ALL
