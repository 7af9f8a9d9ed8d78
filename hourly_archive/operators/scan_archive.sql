SELECT v.request_id, v.series_id, c.ts, c.value, c.tier
FROM valid v JOIN clean c ON c.series_id = v.series_id
     AND year(c.ts) BETWEEN year(v.start_date) AND year(v.end_date)
