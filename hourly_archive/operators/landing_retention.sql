WITH deciding AS (
    SELECT page_id, value, row_number() OVER (
        PARTITION BY series_id, ts ORDER BY fetched_at DESC, tier_rank DESC, value DESC NULLS LAST, page_id DESC
    ) AS rn
    FROM ranked WHERE NOT (value IS NULL AND ts >= date_trunc('month', fetched_at))
)
SELECT p.page_id, p.series_id, p.tier, p.month, count(d.value) AS n_supplied,
       count(d.page_id) - count(d.value) AS n_deleted, count(d.page_id) = 0 AS removable
FROM (SELECT * FROM checked WHERE reason IS NULL) p
LEFT JOIN (SELECT * FROM deciding WHERE rn = 1) d ON d.page_id = p.page_id
GROUP BY p.page_id, p.series_id, p.tier, p.month
