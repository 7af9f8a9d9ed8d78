SELECT series_id, month, ts AS Date, value FROM recent_latest
