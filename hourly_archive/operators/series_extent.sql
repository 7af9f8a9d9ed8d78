SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n FROM clean GROUP BY series_id
