WITH peaks AS (
    SELECT c.series_id, c.ts FROM clean c
    WHERE c.value <= -50
      AND NOT EXISTS (SELECT 1 FROM clean b WHERE b.series_id = c.series_id AND b.value <= c.value AND b.value <= -50
                      AND b.ts >= c.ts - INTERVAL 24 HOUR AND b.ts < c.ts)
      AND NOT EXISTS (SELECT 1 FROM clean a WHERE a.series_id = c.series_id AND a.value < c.value AND a.value <= -50
                      AND a.ts > c.ts AND a.ts <= c.ts + INTERVAL 24 HOUR)
),
near_peaks AS (
    SELECT p.series_id, CAST(date_diff('hour', p.ts, c.ts) AS INT) AS offset_hours, c.value
    FROM peaks p JOIN clean c ON c.series_id = p.series_id
         AND c.ts >= p.ts - INTERVAL 24 HOUR AND c.ts <= p.ts + INTERVAL 120 HOUR
)
SELECT series_id, offset_hours, count(*) AS n_storms, avg(value) AS mean_value, median(value) AS median_value,
       min(value) AS min_value, max(value) AS max_value
FROM near_peaks GROUP BY series_id, offset_hours
