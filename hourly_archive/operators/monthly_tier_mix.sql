SELECT series_id, month, n_f, n_p, n_rt, CAST(day(last_day(month)) * 24 - n_stored AS BIGINT) AS n_missing
FROM (
    SELECT series_id, CAST(date_trunc('month', ts) AS DATE) AS month,
           count(*) FILTER (WHERE tier = 'F') AS n_f,
           count(*) FILTER (WHERE tier = 'P') AS n_p,
           count(*) FILTER (WHERE tier = 'RT') AS n_rt,
           count(*) AS n_stored
    FROM clean
    GROUP BY 1, 2
)
