WITH outdated AS (
    SELECT DISTINCT h.series_id, CAST(date_trunc('month', h.Date) AS DATE) AS month, c.tier AS expected_tier
    FROM stored_hours h
    JOIN intervals c ON c.series_id = h.series_id AND c.tier IN ('F', 'P')
         AND CAST(date_trunc('month', h.Date) AS DATE) BETWEEN c.start_month AND c.end_month
    WHERE h."Values" IS NOT NULL AND h."Values" <> 9999 AND h.datatype <> c.tier
)
SELECT m.request_id, m.month, s.expected_tier
FROM months m JOIN outdated s ON s.series_id = m.series_id AND s.month = m.month
