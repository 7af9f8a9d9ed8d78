SELECT index_id, series_id, tier, fetched_at, CAST(year AS INT) AS year, month_no FROM avail
