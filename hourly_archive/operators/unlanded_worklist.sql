SELECT w.series_id, w.month, w.tier, w.url FROM worklist w
WHERE NOT EXISTS (
    SELECT 1 FROM checked c
    WHERE c.reason IS NULL AND c.series_id = w.series_id AND c.month = w.month AND c.tier = w.tier
          AND c.fetched_at <= TIMESTAMP '2026-06-18 12:00:00'
)
