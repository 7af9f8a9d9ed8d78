SELECT page_id, series_id, tier, month, fetched_at, status FROM inventory
