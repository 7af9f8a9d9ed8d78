SELECT series_id, ts, value, tier, fetched_at FROM upserted
