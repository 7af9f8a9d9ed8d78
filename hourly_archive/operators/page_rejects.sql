SELECT page_id, series_id, fetched_at, reason FROM checked WHERE reason IS NOT NULL
