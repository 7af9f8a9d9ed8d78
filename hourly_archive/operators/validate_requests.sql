SELECT request_id, series_id, start_date, end_date, error FROM checked_requests
