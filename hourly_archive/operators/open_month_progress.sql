WITH newest AS (
    SELECT series_id, page_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM (SELECT DISTINCT series_id, page_id, fetched_at FROM readings
              WHERE tier = 'RT' AND month = DATE '2026-06-01' AND fetched_at <= TIMESTAMP '2026-06-18 12:00:00')
    ) WHERE rn = 1
)
SELECT n.series_id, n.page_id, n.fetched_at, count(r.value) AS n_published, max(r.ts) FILTER (WHERE r.value IS NOT NULL) AS last_ts
FROM newest n JOIN readings r ON r.page_id = n.page_id
GROUP BY n.series_id, n.page_id, n.fetched_at
