WITH latest AS (
    SELECT series_id, ts, value, tier, fetched_at, page_id, month FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, ts ORDER BY fetched_at DESC, tier_rank DESC, value DESC NULLS LAST, page_id DESC
        ) AS rn FROM ranked
    ) WHERE rn = 1
)
SELECT series_id, ts, value, tier, fetched_at, page_id FROM latest
