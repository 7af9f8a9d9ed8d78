WITH chart AS (
    SELECT v.request_id, c.ts, c.value,
           date_diff('hour', min(c.ts) OVER (PARTITION BY v.request_id), c.ts) AS h,
           date_diff('hour', min(c.ts) OVER (PARTITION BY v.request_id), max(c.ts) OVER (PARTITION BY v.request_id)) AS n
    FROM valid v JOIN clean c ON c.series_id = v.series_id
         AND c.ts >= CAST(v.start_date AS TIMESTAMP) AND c.ts < CAST(v.end_date + 1 AS TIMESTAMP)
),
placed AS (
    SELECT request_id, ts, value,
           CAST(CASE WHEN n = 0 THEN 0 WHEN h = n THEN 1199 ELSE 1200 * h // n END AS INT) AS column_no
    FROM chart
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, column_no ORDER BY ts) AS from_start,
           row_number() OVER (PARTITION BY request_id, column_no ORDER BY ts DESC) AS from_end,
           row_number() OVER (PARTITION BY request_id, column_no ORDER BY value, ts) AS from_low,
           row_number() OVER (PARTITION BY request_id, column_no ORDER BY value DESC, ts) AS from_high
    FROM placed
)
SELECT request_id, column_no, ts, value FROM numbered WHERE 1 IN (from_start, from_end, from_low, from_high)
