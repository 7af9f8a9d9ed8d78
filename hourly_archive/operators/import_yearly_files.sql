SELECT series_id, ts, value, tier FROM clean
