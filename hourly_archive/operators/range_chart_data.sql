SELECT v.request_id, v.series_id, c.ts, c.value, c.value <= -50 AS at_or_below
FROM valid v JOIN clean c ON c.series_id = v.series_id
     AND c.ts >= CAST(v.start_date AS TIMESTAMP) AND c.ts < CAST(v.end_date + 1 AS TIMESTAMP)
