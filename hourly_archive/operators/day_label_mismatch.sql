WITH labels AS (
    SELECT page_id, i AS day, trim(substr(lines[i], 1, 2)) AS label
    FROM checked, range(1, 1000) AS r(i) WHERE lines IS NOT NULL AND i <= len(lines)
)
SELECT page_id, day, label FROM labels WHERE label <> CAST(day AS VARCHAR)
