index_tables AS (
    SELECT index_id, series_id, tier, fetched_at,
           regexp_extract(html, '(?s)<table(?:\s[^>]*)?>(.*?)</table>', 1) AS tbl
    FROM tier_index_pages
)

index_rows AS (
    SELECT index_id, series_id, tier, fetched_at,
           unnest(regexp_extract_all(tbl, '(?s)<tr(?:\s[^>]*)?>(.*?)</tr>', 1)) AS row_html
    FROM index_tables
)

index_cells AS (
    SELECT index_id, series_id, tier, fetched_at,
           list_transform(regexp_extract_all(row_html, '(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>', 1),
                          lambda x: regexp_replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&nbsp;', ' '),
                                                   '^\s+|\s+$', '', 'g')) AS cells
    FROM index_rows
)

year_cells AS (
    SELECT index_id, series_id, tier, fetched_at, CAST(cells[1] AS INT) AS year, unnest(cells[3:14]) AS cell
    FROM index_cells
    WHERE regexp_full_match(cells[1], '[0-9]{4}')
)

avail AS (
    SELECT DISTINCT index_id, series_id, tier, fetched_at, year, CAST(TRY_CAST(cell AS INT) AS INT) AS month_no
    FROM year_cells
    WHERE regexp_full_match(cell, '[0-9]{1,2}') AND TRY_CAST(cell AS INT) BETWEEN 1 AND 12
)

page_bounds AS (
    SELECT index_id, series_id, tier, fetched_at,
           min(year * 100 + month_no) AS lo, max(year * 100 + month_no) AS hi
    FROM avail GROUP BY ALL
)

intervals AS (
    SELECT series_id, tier,
           make_date(lo // 100, lo % 100, 1) AS start_month,
           make_date(hi // 100, hi % 100, 1) AS end_month
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, tier ORDER BY fetched_at DESC, index_id DESC) AS rn
        FROM page_bounds
    ) WHERE rn = 1
)

parts AS (
    SELECT request_id, series_id,
           CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN list_transform(string_split(starttime, '-'), lambda x: CAST(x AS INT)) END AS sp,
           CASE WHEN regexp_full_match(endtime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN list_transform(string_split(endtime, '-'), lambda x: CAST(x AS INT)) END AS ep
    FROM range_requests
)

typed AS (
    SELECT request_id, series_id,
           CASE WHEN sp[1] >= 1 AND sp[2] BETWEEN 1 AND 12
                     AND sp[3] BETWEEN 1 AND day(last_day(make_date(sp[1], least(greatest(sp[2], 1), 12), 1)))
                THEN make_date(sp[1], sp[2], sp[3]) END AS start_date,
           CASE WHEN ep[1] >= 1 AND ep[2] BETWEEN 1 AND 12
                     AND ep[3] BETWEEN 1 AND day(last_day(make_date(ep[1], least(greatest(ep[2], 1), 12), 1)))
                THEN make_date(ep[1], ep[2], ep[3]) END AS end_date
    FROM parts
)

checked_requests AS (
    SELECT request_id, series_id, start_date, end_date,
           CASE WHEN start_date IS NULL THEN 'bad_start'
                WHEN end_date IS NULL THEN 'bad_end'
                WHEN start_date > end_date THEN 'reversed' END AS error
    FROM typed
)

valid AS (
    SELECT request_id, series_id, start_date, end_date FROM checked_requests WHERE error IS NULL
)

months AS (
    SELECT request_id, series_id, month,
           greatest(month, start_date) AS first_day,
           least(last_day(month), end_date) AS last_day
    FROM (
        SELECT request_id, series_id, start_date, end_date,
               CAST(unnest(generate_series(CAST(date_trunc('month', start_date) AS TIMESTAMP),
                                           CAST(date_trunc('month', end_date) AS TIMESTAMP),
                                           INTERVAL 1 MONTH)) AS DATE) AS month
        FROM valid
    )
)

landed AS (
    SELECT DISTINCT page_id, series_id, url, status, html, fetched_at FROM month_pages
)

addressed AS (
    SELECT *,
           regexp_extract(regexp_replace(url, '[?#].*$', ''), '/hx_(final|provisional|realtime)/([^/]*)(/|$)', 1) AS tier_name,
           regexp_extract(regexp_replace(url, '[?#].*$', ''), '/hx_(final|provisional|realtime)/([^/]*)(/|$)', 2) AS month_segment
    FROM landed
)

inventory AS (
    SELECT page_id, series_id, url, status, html, fetched_at,
           CASE tier_name WHEN 'final' THEN 'F' WHEN 'provisional' THEN 'P' WHEN 'realtime' THEN 'RT' END AS tier,
           CASE
               WHEN month_segment = 'presentmonth' THEN CAST(date_trunc('month', fetched_at) AS DATE)
               WHEN month_segment = 'lastmonth' THEN CAST(date_trunc('month', fetched_at) - INTERVAL 1 MONTH AS DATE)
               WHEN regexp_full_match(month_segment, '[0-9]{4}(0[1-9]|1[0-2])')
                   THEN make_date(CAST(substr(month_segment, 1, 4) AS INT), CAST(substr(month_segment, 5, 2) AS INT), 1)
           END AS month
    FROM addressed
)

blocks AS (
    SELECT *,
           CASE WHEN regexp_matches(html, '(?s)<pre class="data">.*?</pre>')
                THEN regexp_replace(regexp_extract(html, '(?s)<pre class="data">(.*?)</pre>', 1), '<[^>]*>', '', 'g')
           END AS block
    FROM inventory
)

split AS (
    SELECT *,
           CASE WHEN block IS NOT NULL
                THEN list_filter(string_split_regex(block, '\r?\n')[9:], lambda x: trim(x) <> '')
           END AS lines,
           CASE WHEN month IS NOT NULL THEN day(last_day(month)) END AS n_days
    FROM blocks
)

gridded AS (
    SELECT *,
           list_transform(lines, lambda l: list_transform(range(0, 24), lambda h: trim(substr(l, 4 + 4 * h + h // 8, 4)))) AS grid
    FROM split
)

checked AS (
    SELECT *,
           CASE
               WHEN html IS NULL THEN 'no_body'
               WHEN status IS NULL OR status <> 200 THEN 'http_status'
               WHEN tier IS NULL OR month IS NULL THEN 'bad_url'
               WHEN block IS NULL THEN 'no_block'
               WHEN len(lines) <> n_days THEN 'day_count'
               WHEN NOT list_bool_and(list_transform(flatten(grid), lambda c: regexp_full_match(c, '-?[0-9]{1,4}'))) THEN 'bad_cell'
           END AS reason
    FROM gridded
)

cells AS (
    SELECT page_id, series_id, CAST(month AS TIMESTAMP) + to_hours(CAST((i - 1) * 24 + h AS BIGINT)) AS ts,
           trim(substr(lines[i], 4 + 4 * h + h // 8, 4)) AS cell
    FROM checked, range(1, 32) AS r(i), range(0, 24) AS hs(h)
    WHERE lines IS NOT NULL AND month IS NOT NULL AND i <= len(lines) AND i <= n_days
)

rebuilt AS (
    SELECT series_id, tier AS datatype, strftime(start_month, '%Y-%m') AS starttime, strftime(end_month, '%Y-%m') AS endtime
    FROM intervals WHERE tier IN ('F', 'P')
)

clean AS (
    SELECT series_id, ts, value, tier FROM (
        SELECT series_id, Date AS ts,
               CASE WHEN "Values" IS NULL OR "Values" = 9999 THEN NULL ELSE CAST("Values" AS INT) END AS value,
               datatype AS tier,
               row_number() OVER (
                   PARTITION BY series_id, Date
                   ORDER BY CASE datatype WHEN 'F' THEN 3 WHEN 'P' THEN 2 WHEN 'RT' THEN 1 ELSE 0 END DESC,
                            CASE WHEN "Values" IS NULL OR "Values" = 9999 THEN NULL ELSE "Values" END DESC NULLS LAST
               ) AS rn
        FROM stored_hours
    ) WHERE rn = 1 AND value IS NOT NULL
)

spine AS (
    SELECT request_id, series_id,
           unnest(generate_series(CAST(start_date AS TIMESTAMP),
                                  CAST(end_date AS TIMESTAMP) + INTERVAL 23 HOUR,
                                  INTERVAL 1 HOUR)) AS ts
    FROM valid
)

present AS (
    SELECT DISTINCT series_id, Date AS ts FROM stored_hours WHERE "Values" IS NOT NULL AND "Values" <> 9999
)

readings AS (
    SELECT page_id, series_id, tier, month, fetched_at,
           CAST(month AS TIMESTAMP) + to_hours(CAST(d * 24 + h AS BIGINT)) AS ts,
           NULLIF(CAST(grid[d + 1][h + 1] AS INT), 9999) AS value
    FROM checked,
         range(0, 31) AS days(d),
         range(0, 24) AS hours(h)
    WHERE reason IS NULL AND d < n_days
)

recent_latest AS (
    SELECT series_id, ts, value, month, fetched_at, page_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts ORDER BY fetched_at DESC, value DESC NULLS LAST, page_id DESC
        ) AS rn FROM readings
        WHERE tier = 'RT' AND month IN (DATE '2026-05-01', DATE '2026-06-01')
              AND fetched_at <= TIMESTAMP '2026-06-18 12:00:00'
    ) WHERE rn = 1
)

ranked AS (SELECT *, CASE tier WHEN 'F' THEN 3 WHEN 'P' THEN 2 WHEN 'RT' THEN 1 ELSE 0 END AS tier_rank FROM readings)

stored_catalog AS (
    SELECT DISTINCT series_id, datatype AS tier,
           CAST(strptime(starttime || '-01', '%Y-%m-%d') AS DATE) AS start_month,
           CAST(strptime(endtime || '-01', '%Y-%m-%d') AS DATE) AS end_month
    FROM tier_catalog
)

per_series AS (
    SELECT series_id,
           min(start_month) FILTER (WHERE tier = 'F') AS f_start, max(end_month) FILTER (WHERE tier = 'F') AS f_end,
           min(start_month) FILTER (WHERE tier = 'P') AS p_start, max(end_month) FILTER (WHERE tier = 'P') AS p_end,
           max(end_month) AS last_month
    FROM stored_catalog GROUP BY series_id
)

stale AS (
    SELECT DISTINCT h.series_id, CAST(date_trunc('month', h.Date) AS DATE) AS month, c.tier AS expected_tier
    FROM stored_hours h
    JOIN stored_catalog c ON c.series_id = h.series_id
         AND CAST(date_trunc('month', h.Date) AS DATE) BETWEEN c.start_month AND c.end_month
    WHERE h."Values" IS NOT NULL AND h."Values" <> 9999 AND h.datatype <> c.tier
)

reasons_long AS (
    SELECT DISTINCT s.series_id, CAST(date_trunc('month', s.ts) AS DATE) AS month, 'missing' AS reason
    FROM spine s ANTI JOIN present p ON p.series_id = s.series_id AND p.ts = s.ts
    UNION ALL
    SELECT DISTINCT m.series_id, m.month, 'stale' AS reason FROM months m JOIN stale s USING (series_id, month)
    UNION ALL
    SELECT DISTINCT series_id, DATE '2026-06-01' AS month, 'open' AS reason FROM valid WHERE end_date >= DATE '2026-06-01'
)

reasons AS (
    SELECT series_id, month, list_sort(list_distinct(list(reason))) AS reasons
    FROM reasons_long WHERE month <= DATE '2026-06-01' GROUP BY series_id, month
)

work AS (
    SELECT r.series_id, r.month, r.reasons,
           CASE WHEN r.month BETWEEN c.f_start AND c.f_end THEN 'F'
                WHEN r.month BETWEEN c.p_start AND c.p_end THEN 'P'
                WHEN c.last_month IS NULL OR r.month > c.last_month THEN 'RT' END AS tier
    FROM reasons r LEFT JOIN per_series c ON c.series_id = r.series_id
)

worklist AS (
    SELECT w.series_id, w.month, w.tier,
           g.base_url || '/hx_' || CASE w.tier WHEN 'F' THEN 'final' WHEN 'P' THEN 'provisional' ELSE 'realtime' END
               || '/' || strftime(w.month, '%Y%m') || '/index.html' AS url,
           w.reasons
    FROM work w LEFT JOIN series_registry g ON g.series_id = w.series_id
    WHERE w.tier IS NOT NULL
)

candidates AS (
    SELECT series_id, Date AS ts,
           CASE WHEN "Values" IS NULL OR "Values" = 9999 THEN NULL ELSE CAST("Values" AS INT) END AS value,
           datatype AS tier, TIMESTAMP '1970-01-01 00:00:00' AS fetched_at
    FROM stored_hours
    UNION ALL
    SELECT series_id, ts, value, tier, fetched_at FROM readings
    WHERE NOT (value IS NULL AND ts >= date_trunc('month', fetched_at))
)

upserted AS (
    SELECT series_id, ts, value, tier, fetched_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts
            ORDER BY fetched_at DESC, CASE tier WHEN 'F' THEN 3 WHEN 'P' THEN 2 WHEN 'RT' THEN 1 ELSE 0 END DESC,
                     value DESC NULLS LAST
        ) AS rn FROM candidates
    ) WHERE rn = 1 AND value IS NOT NULL
)
