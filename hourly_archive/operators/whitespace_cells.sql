WITH tokens AS (
    SELECT page_id, i AS day,
           string_split_regex(regexp_replace(lines[i], '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+')[2:] AS cells
    FROM checked, range(1, 1000) AS r(i) WHERE lines IS NOT NULL AND i <= len(lines)
)
SELECT page_id, day, cells, len(cells) = 24 AS well_formed FROM tokens
