SELECT series_id, ts, value, tier FROM (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, ts ORDER BY fetched_at DESC, tier_rank DESC, value DESC NULLS LAST
    ) AS rn
    FROM ranked WHERE NOT (value IS NULL AND ts >= date_trunc('month', fetched_at))
) WHERE rn = 1 AND value IS NOT NULL
