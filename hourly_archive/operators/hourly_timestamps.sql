SELECT page_id, series_id, tier, CAST(month AS TIMESTAMP) + to_hours(CAST((i - 1) * 24 + h AS BIGINT)) AS ts,
       trim(substr(lines[i], 4 + 4 * h + h // 8, 4)) AS cell, fetched_at
FROM checked, range(1, 32) AS r(i), range(0, 24) AS hs(h)
WHERE lines IS NOT NULL AND month IS NOT NULL AND i <= len(lines) AND i <= n_days
