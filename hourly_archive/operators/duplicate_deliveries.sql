SELECT page_id, any_value(series_id) AS series_id, count(*) AS n_deliveries
FROM month_pages GROUP BY page_id HAVING count(*) > 1
