WITH storm AS (
    SELECT series_id, ts, value FROM clean WHERE value <= -50
),
flagged AS (
    SELECT *,
           CASE WHEN lag(ts) OVER (PARTITION BY series_id ORDER BY ts) = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS is_start
    FROM storm
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY series_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
)
SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours, min(value) AS min_value,
       (array_agg(ts ORDER BY value, ts))[1] AS min_ts
FROM numbered
GROUP BY series_id, run
