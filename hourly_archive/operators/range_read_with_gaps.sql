SELECT s.request_id, s.series_id, s.ts, c.value, c.tier
FROM spine s LEFT JOIN clean c ON c.series_id = s.series_id AND c.ts = s.ts
