SELECT series_id, tier, start_month, end_month FROM stored_catalog
