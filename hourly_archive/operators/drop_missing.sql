SELECT page_id, series_id, tier, ts, value, fetched_at FROM readings WHERE value IS NOT NULL
