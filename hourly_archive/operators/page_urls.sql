SELECT series_id, month, tier, url FROM worklist
