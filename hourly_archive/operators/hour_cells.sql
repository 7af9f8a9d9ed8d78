SELECT page_id, i AS day, CAST(h AS INT) AS hour, trim(substr(lines[i], 4 + 4 * h + h // 8, 4)) AS cell
FROM checked, range(1, 1000) AS r(i), range(0, 24) AS hs(h) WHERE lines IS NOT NULL AND i <= len(lines)
