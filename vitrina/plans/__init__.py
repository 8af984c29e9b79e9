"""Whole jobs over a folder of Parquet tables, one function per job.

Each job takes the session and the folder holding the tables (``raw_listings``,
``fetched_pages``, ``log_lines``, ``crawl_runs``, ``shop_categories``) and returns the
result DataFrame.  Jobs that also write (log appends, exports, quarantines) write below
the session's shared checkpoint folder unless given an output folder.
"""
