SELECT series_id, ts, n_rows, n_versions, tiers FROM (
    SELECT series_id, Date AS ts, count(*) AS n_rows,
           count(DISTINCT struct_pack(v := "Values", t := datatype)) AS n_versions,
           list_sort(list_distinct(list(datatype))) AS tiers
    FROM stored_hours GROUP BY series_id, Date
) WHERE n_versions >= 2
