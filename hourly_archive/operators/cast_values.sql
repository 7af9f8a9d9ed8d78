SELECT page_id, series_id, ts, CASE WHEN regexp_full_match(cell, '-?[0-9]{1,4}') THEN CAST(cell AS INT) END AS value
FROM cells
