WITH indexes AS (SELECT DISTINCT series_id, tier, fetched_at, index_id FROM avail),
moments AS (SELECT DISTINCT series_id, fetched_at AS moment FROM indexes),
shown AS (
    SELECT m.series_id, m.moment, i.index_id, row_number() OVER (
        PARTITION BY m.series_id, m.moment, i.tier ORDER BY i.fetched_at DESC, i.index_id DESC
    ) AS rn
    FROM moments m JOIN indexes i ON i.series_id = m.series_id AND i.fetched_at <= m.moment
),
best AS (
    SELECT s.series_id, s.moment, make_date(a.year, a.month_no, 1) AS month,
           max(CASE a.tier WHEN 'F' THEN 3 WHEN 'P' THEN 2 ELSE 1 END) AS rank
    FROM shown s JOIN avail a ON a.index_id = s.index_id WHERE s.rn = 1 GROUP BY ALL
),
moves AS (
    SELECT * FROM (
        SELECT *, lag(rank) OVER (PARTITION BY series_id, month ORDER BY moment) AS rank_before FROM best
    ) WHERE rank_before IS DISTINCT FROM rank
)
SELECT series_id, month, CASE rank WHEN 3 THEN 'F' WHEN 2 THEN 'P' ELSE 'RT' END AS tier, moment AS valid_from,
       lead(moment) OVER (PARTITION BY series_id, month ORDER BY moment) AS valid_to
FROM moves
