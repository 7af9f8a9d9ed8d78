WITH known AS (
    SELECT v.request_id, c.*, row_number() OVER (
        PARTITION BY v.request_id, c.ts
        ORDER BY c.fetched_at DESC, CASE c.tier WHEN 'F' THEN 3 WHEN 'P' THEN 2 WHEN 'RT' THEN 1 ELSE 0 END DESC,
                 c.value DESC NULLS LAST
    ) AS rn
    FROM valid v
    JOIN range_requests r ON r.request_id = v.request_id
    JOIN candidates c ON c.series_id = v.series_id AND c.fetched_at <= r.requested_at
         AND c.ts >= CAST(v.start_date AS TIMESTAMP) AND c.ts < CAST(v.end_date + 1 AS TIMESTAMP)
)
SELECT request_id, series_id, ts, value, tier, fetched_at FROM known WHERE rn = 1 AND value IS NOT NULL
