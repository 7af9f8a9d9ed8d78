WITH years AS (
    SELECT request_id, series_id, CAST(unnest(range(year(start_date), year(end_date) + 1)) AS INT) AS year FROM valid
)
SELECT y.request_id, y.series_id, y.year, make_date(y.year, CAST(mo AS INT), 1) AS month
FROM years y, range(1, 13) AS mos(mo)
WHERE NOT EXISTS (SELECT 1 FROM stored_hours h WHERE h.series_id = y.series_id AND year(h.Date) = y.year)
