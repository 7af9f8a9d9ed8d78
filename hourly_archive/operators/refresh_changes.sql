SELECT coalesce(o.series_id, n.series_id) AS series_id, coalesce(o.ts, n.ts) AS ts,
       o.value AS old_value, o.tier AS old_tier, n.value AS new_value, n.tier AS new_tier,
       CASE WHEN n.ts IS NULL THEN 'removed' WHEN o.ts IS NULL THEN 'added' ELSE 'changed' END AS change
FROM clean o FULL OUTER JOIN upserted n ON o.series_id = n.series_id AND o.ts = n.ts
WHERE o.ts IS NULL OR n.ts IS NULL OR o.value <> n.value OR o.tier <> n.tier
