SELECT page_id, i AS day, lines[i] AS line
FROM checked, range(1, 1000) AS r(i)
WHERE lines IS NOT NULL AND i <= len(lines)
