WITH old AS (SELECT DISTINCT series_id, datatype, starttime AS stored_start, endtime AS stored_end FROM tier_catalog)
SELECT coalesce(o.series_id, n.series_id) AS series_id, coalesce(o.datatype, n.datatype) AS datatype,
       o.stored_start, o.stored_end, n.starttime AS new_start, n.endtime AS new_end
FROM old o FULL OUTER JOIN rebuilt n ON o.series_id = n.series_id AND o.datatype = n.datatype
WHERE o.stored_start IS DISTINCT FROM n.starttime OR o.stored_end IS DISTINCT FROM n.endtime
