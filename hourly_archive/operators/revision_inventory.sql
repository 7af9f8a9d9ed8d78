SELECT series_id, month, tier, count(*) AS n_pages, count(*) FILTER (WHERE reason IS NULL) AS n_usable,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM checked WHERE tier IS NOT NULL AND month IS NOT NULL GROUP BY ALL
