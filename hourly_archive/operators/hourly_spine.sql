SELECT request_id, series_id, ts FROM spine
