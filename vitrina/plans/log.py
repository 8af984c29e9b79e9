"""Listing-log jobs: appending records to a JSON-lines log folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.tables import raw_listings
from vitrina.session import work_path
from vitrina.sources.log import append_raw, scan_raw


def append_listings(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append every raw listing to the log folder and return the whole folder read back."""
    target = log_dir or work_path(spark, "listing-log")
    append_raw(raw_listings(spark, tables_dir), target)
    return scan_raw(spark, target)


# Reference SQL (DuckDB): appending to an empty log folder reads back the input rows.
APPENDED_LOG_SQL = "SELECT timestamp, source, name, price, price_with_off, available, description FROM raw_listings"
