SELECT series_id, datatype, starttime, endtime FROM rebuilt
