SELECT series_id, month, tier, url, reasons FROM worklist
