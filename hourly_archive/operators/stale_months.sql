SELECT m.request_id, m.series_id, m.month, s.expected_tier
FROM months m JOIN stale s ON s.series_id = m.series_id AND s.month = m.month
