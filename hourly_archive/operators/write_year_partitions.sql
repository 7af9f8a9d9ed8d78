SELECT series_id, ts, value, tier, CAST(year(ts) AS INT) AS year FROM clean
