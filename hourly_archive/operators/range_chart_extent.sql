SELECT v.request_id, v.series_id, min(c.ts) AS first_ts, max(c.ts) AS last_ts, count(*) AS n
FROM valid v JOIN clean c ON c.series_id = v.series_id
     AND c.ts >= CAST(v.start_date AS TIMESTAMP) AND c.ts < CAST(v.end_date + 1 AS TIMESTAMP)
GROUP BY ALL
