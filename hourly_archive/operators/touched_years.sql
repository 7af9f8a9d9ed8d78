SELECT request_id, series_id, CAST(unnest(range(year(start_date), year(end_date) + 1)) AS INT) AS year FROM valid
