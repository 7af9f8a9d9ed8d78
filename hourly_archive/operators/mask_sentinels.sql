SELECT page_id, series_id, ts,
       NULLIF(CASE WHEN regexp_full_match(cell, '-?[0-9]{1,4}') THEN CAST(cell AS INT) END, 9999) AS value
FROM cells
