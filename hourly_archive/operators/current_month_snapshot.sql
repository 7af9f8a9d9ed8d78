SELECT series_id, ts, value FROM recent_latest WHERE month = DATE '2026-06-01'
