SELECT request_id, series_id, month, first_day, last_day, CAST(24 * (last_day - first_day + 1) AS INT) AS expected_hours
FROM months
