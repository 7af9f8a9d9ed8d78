WITH series_ends AS (
    SELECT series_id,
           max(end_month) FILTER (WHERE tier = 'F') AS f_end,
           min(start_month) FILTER (WHERE tier = 'RT') AS rt_start
    FROM intervals GROUP BY series_id
)
SELECT m.request_id, m.series_id, m.month,
       CASE WHEN c.f_end IS NOT NULL AND year(m.month) <= year(c.f_end) THEN 'F'
            WHEN c.rt_start IS NULL OR year(m.month) < year(c.rt_start) THEN 'P'
            ELSE 'RT' END AS tier
FROM months m LEFT JOIN series_ends c ON c.series_id = m.series_id
