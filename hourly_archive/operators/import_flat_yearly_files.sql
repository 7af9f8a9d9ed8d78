WITH bodies AS (
    SELECT file_id, series_id, modified_at, string_split_regex(body, '\r?\n') AS texts FROM yearly_files
),
numbered AS (
    SELECT file_id, series_id, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM bodies
),
typed_lines AS (
    SELECT file_id, series_id, modified_at, line_no, TRY_CAST(string_split(line, chr(9))[1] AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(string_split(line, chr(9))[2] AS DOUBLE) AS INT) AS value, string_split(line, chr(9))[3] AS tier
    FROM numbered
    WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00\t(-?[0-9]{1,4}(\.0)?)?\t(F|P|RT)')
)
SELECT series_id, ts, value, tier, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY modified_at DESC, file_id DESC, line_no DESC) AS rn
    FROM typed_lines WHERE ts IS NOT NULL AND value IS NOT NULL AND value <> 9999
) WHERE rn = 1
