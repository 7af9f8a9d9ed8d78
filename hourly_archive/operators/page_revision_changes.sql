WITH successive AS (
    SELECT series_id, month, tier, ts, page_id, fetched_at, lag(page_id) OVER w AS previous_page_id,
           lag(value) OVER w AS old_value, value AS new_value
    FROM readings WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, tier, ts ORDER BY fetched_at, page_id)
)
SELECT * FROM successive WHERE old_value <> new_value
