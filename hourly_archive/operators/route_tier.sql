SELECT m.request_id, m.series_id, m.month,
       CASE WHEN m.month BETWEEN c.f_start AND c.f_end THEN 'F'
            WHEN m.month BETWEEN c.p_start AND c.p_end THEN 'P'
            WHEN c.last_month IS NULL OR m.month > c.last_month THEN 'RT' END AS tier
FROM months m LEFT JOIN per_series c ON c.series_id = m.series_id
