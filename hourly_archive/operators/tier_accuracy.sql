WITH last_words AS (
    SELECT series_id, ts, month, tier, tier_rank, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, ts, tier ORDER BY fetched_at DESC, value DESC) AS rn
        FROM ranked WHERE value IS NOT NULL
    ) WHERE rn = 1
)
SELECT a.series_id, a.month, a.tier, b.tier AS better_tier, count(*) AS n_hours, avg(a.value - b.value) AS mean_diff,
       sqrt(avg((a.value - b.value) * (a.value - b.value))) AS rms_diff, max(abs(a.value - b.value)) AS max_abs_diff
FROM last_words a JOIN last_words b ON a.series_id = b.series_id AND a.ts = b.ts AND b.tier_rank > a.tier_rank
GROUP BY ALL
