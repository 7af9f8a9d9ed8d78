WITH chosen AS (
    SELECT series_id, ts, value, fetched_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts ORDER BY fetched_at DESC, value DESC NULLS LAST, page_id DESC
        ) AS rn FROM readings WHERE tier = 'RT' AND month = DATE '2026-06-01'
    ) WHERE rn = 1
)
SELECT series_id, max(ts) AS ts, arg_max(value, ts) AS value, arg_max(fetched_at, ts) AS fetched_at
FROM chosen WHERE value IS NOT NULL GROUP BY series_id
