SELECT series_id, ts, value, tier FROM clean ORDER BY series_id, ts
