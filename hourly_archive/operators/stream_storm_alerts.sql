WITH shown AS (
    SELECT series_id, ts, value, {'at': fetched_at, 'value': value} AS sighting
    FROM readings
    WHERE tier = 'RT' AND value IS NOT NULL
          AND month IN (CAST(date_trunc('month', fetched_at) AS DATE),
                        CAST(date_trunc('month', fetched_at) - INTERVAL 1 MONTH AS DATE))
),
extremes AS (
    SELECT series_id, ts, min(sighting) FILTER (WHERE value <= -50) AS earliest, max(sighting) AS newest
    FROM shown GROUP BY series_id, ts
)
SELECT series_id, ts, earliest['at'] AS first_seen, earliest['value'] AS first_value, newest['value'] AS latest_value
FROM extremes WHERE earliest IS NOT NULL
