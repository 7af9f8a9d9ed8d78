SELECT page_id, i AS day, list_transform(range(0, 24), lambda h: substr(lines[i], 4 + 4 * h + h // 8, 4)) AS cells
FROM checked, range(1, 1000) AS r(i) WHERE lines IS NOT NULL AND i <= len(lines)
