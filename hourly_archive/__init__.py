"""Spark jobs that keep an archive of hourly index series published as monthly pages.

Pages are landed in a table (one row per fetch).  The jobs parse them into
hourly readings, check what a stored archive lacks or holds in an outdated
quality tier, merge new readings under replace-and-delete rules, store the
archive partitioned by year, and answer date-range and threshold queries.
"""
