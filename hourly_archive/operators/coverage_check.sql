SELECT DISTINCT s.request_id, strftime(s.ts, '%Y-%m') AS month
FROM spine s ANTI JOIN present p ON p.series_id = s.series_id AND p.ts = s.ts
