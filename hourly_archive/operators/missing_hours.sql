SELECT s.request_id, s.series_id, s.ts
FROM spine s ANTI JOIN present p ON p.series_id = s.series_id AND p.ts = s.ts
