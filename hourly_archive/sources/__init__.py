"""Reading and writing: landed tables, the year-partitioned archive, and the
text forms (yearly and monthly tab-separated files, the catalog CSV)."""
