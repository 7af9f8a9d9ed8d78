WITH refresh_series AS (
    SELECT series_id,
           min(start_month) FILTER (WHERE tier = 'F') AS f_start, max(end_month) FILTER (WHERE tier = 'F') AS f_end,
           min(start_month) FILTER (WHERE tier = 'P') AS p_start, max(end_month) FILTER (WHERE tier = 'P') AS p_end,
           min(start_month) FILTER (WHERE tier = 'RT') AS rt_start,
           max(end_month) AS last_month
    FROM intervals GROUP BY series_id
),
better AS (
    SELECT DISTINCT h.series_id, CAST(date_trunc('month', h.Date) AS DATE) AS month
    FROM stored_hours h
    JOIN intervals c ON c.series_id = h.series_id AND c.tier IN ('F', 'P')
         AND CAST(date_trunc('month', h.Date) AS DATE) BETWEEN c.start_month AND c.end_month
    WHERE h."Values" IS NOT NULL AND h."Values" <> 9999 AND h.datatype <> c.tier
),
to_load AS (
    SELECT DISTINCT series_id, month FROM (
        SELECT s.series_id, CAST(date_trunc('month', s.ts) AS DATE) AS month
        FROM spine s ANTI JOIN present p ON p.series_id = s.series_id AND p.ts = s.ts
        UNION ALL
        SELECT m.series_id, m.month FROM months m JOIN better b USING (series_id, month)
        UNION ALL
        SELECT series_id, DATE '2026-06-01' FROM valid WHERE end_date >= DATE '2026-06-01'
    ) WHERE month <= DATE '2026-06-01'
),
routed AS (
    SELECT l.series_id, l.month,
           CASE WHEN l.month BETWEEN c.f_start AND c.f_end THEN 'F'
                WHEN l.month BETWEEN c.p_start AND c.p_end THEN 'P'
                WHEN c.rt_start IS NULL THEN CASE WHEN c.last_month IS NULL OR l.month > c.last_month THEN 'RT' END
                WHEN l.month >= c.rt_start THEN 'RT'
                WHEN l.month > least(c.f_end, c.p_end) THEN 'P' END AS tier
    FROM to_load l LEFT JOIN refresh_series c ON c.series_id = l.series_id
),
loaded AS (
    SELECT r.series_id, r.ts, r.value, r.tier, r.fetched_at
    FROM readings r JOIN routed w ON w.series_id = r.series_id AND w.month = r.month AND w.tier = r.tier
    WHERE r.fetched_at <= TIMESTAMP '2026-06-18 12:00:00'
      AND NOT (r.value IS NULL AND r.ts >= date_trunc('month', r.fetched_at))
),
merged AS (
    SELECT series_id, ts, value, tier FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts
            ORDER BY fetched_at DESC, CASE tier WHEN 'F' THEN 3 WHEN 'P' THEN 2 WHEN 'RT' THEN 1 ELSE 0 END DESC,
                     value DESC NULLS LAST
        ) AS rn
        FROM (
            SELECT series_id, Date AS ts,
                   CASE WHEN "Values" IS NULL OR "Values" = 9999 THEN NULL ELSE CAST("Values" AS INT) END AS value,
                   datatype AS tier, TIMESTAMP '1970-01-01 00:00:00' AS fetched_at
            FROM stored_hours
            UNION ALL
            SELECT * FROM loaded
        )
    ) WHERE rn = 1 AND value IS NOT NULL
)
SELECT v.request_id, v.series_id, m.ts, m.value, m.tier
FROM valid v JOIN merged m ON m.series_id = v.series_id
     AND m.ts >= CAST(v.start_date AS TIMESTAMP) AND m.ts < CAST(v.end_date + 1 AS TIMESTAMP)
