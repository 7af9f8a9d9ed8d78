WITH bodies AS (
    SELECT file_id, series_id, string_split_regex(body, '\r?\n') AS texts FROM yearly_files
),
numbered AS (
    SELECT file_id, series_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM bodies
),
typed_lines AS (
    SELECT file_id, series_id, line_no, TRY_CAST(string_split(line, chr(9))[1] AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(string_split(line, chr(9))[2] AS DOUBLE) AS INT) AS value, string_split(line, chr(9))[3] AS tier
    FROM numbered
    WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00\t(-?[0-9]{1,4}(\.0)?)?\t(F|P|RT)')
),
file_hours AS (
    SELECT * FROM typed_lines WHERE ts IS NOT NULL AND value IS NOT NULL AND value <> 9999
    QUALIFY row_number() OVER (PARTITION BY file_id, ts ORDER BY line_no DESC) = 1
),
archived AS (
    SELECT series_id, ts, value, tier FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts ORDER BY fetched_at DESC, tier_rank DESC, value DESC NULLS LAST
        ) AS rn FROM ranked WHERE NOT (value IS NULL AND ts >= date_trunc('month', fetched_at))
    ) WHERE rn = 1 AND value IS NOT NULL
),
files AS (
    SELECT file_id, series_id, TRY_CAST(regexp_extract(path, 'hx_([0-9]{4})\.txt$', 1) AS INT) AS year FROM yearly_files
)
SELECT f.file_id, f.series_id, f.year,
       (SELECT count(*) FROM file_hours h JOIN archived a USING (series_id, ts)
        WHERE h.file_id = f.file_id AND h.value = a.value AND h.tier = a.tier) AS n_same,
       (SELECT count(*) FROM file_hours h JOIN archived a USING (series_id, ts)
        WHERE h.file_id = f.file_id AND h.value <> a.value) AS n_other_value,
       (SELECT count(*) FROM file_hours h JOIN archived a USING (series_id, ts)
        WHERE h.file_id = f.file_id AND h.tier <> a.tier) AS n_other_tier,
       (SELECT count(*) FROM file_hours h ANTI JOIN archived a USING (series_id, ts) WHERE h.file_id = f.file_id) AS n_extra,
       (SELECT count(*) FROM archived a WHERE a.series_id = f.series_id AND year(a.ts) = f.year
        AND NOT EXISTS (SELECT 1 FROM file_hours h WHERE h.file_id = f.file_id AND h.ts = a.ts)) AS n_missing
FROM files f
