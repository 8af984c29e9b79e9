"""Crawl-run reporting: rows observed since each run started, timing and throughput.

Counting "records at or after each run's start second" is a range condition between two
growing tables.  It is computed without pairing records with runs:

1. records are counted per second (combined map-side, so a hot second costs nothing);
2. per-second counts and run-start markers are bucketed by day, and a window inside each
   bucket sums, for every marker, the records of that bucket at or after its second;
3. a small table of per-bucket totals (one row per day) gives the records of all later
   buckets.

Every window partition holds at most one row per second of one day plus that day's run
starts, so no task grows with the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.timing import duration_label, elapsed_seconds, epoch_second, format_instant, rate_per_second

BUCKET_SECONDS = 86_400


def start_second(runs: DataFrame) -> DataFrame:
    """crawl_id and the run start rounded down to a whole epoch second."""
    return runs.select("crawl_id", epoch_second(F.col("started_at")).alias("since"))


def rows_since(records: DataFrame, since: int) -> DataFrame:
    """Records observed at or after ``since`` (epoch seconds); no upper bound."""
    return records.where(F.col("timestamp") >= F.lit(since))


def count_since(records: DataFrame, thresholds: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For each (crawl_id, since) row: the number of records with ``timestamp >= since``.

    Null timestamps never count; repeated records count each time.  Returns
    ``crawl_id, new_rows`` with one row per threshold row.
    """
    per_second = (
        records.where(F.col("timestamp").isNotNull())
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return count_since_per_second(per_second, thresholds, bucket_seconds)


def count_since_per_second(per_second: DataFrame, thresholds: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``count_since`` over records already counted per second (columns timestamp, n)."""

    def bucket(name: str):
        return F.floor(F.col(name) / F.lit(bucket_seconds)).cast("bigint")

    counts = per_second.select(
        bucket("timestamp").alias("bucket"),
        F.col("timestamp").alias("ts"),
        F.lit(0).alias("kind"),
        F.col("n").cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("crawl_id"),
    )
    markers = thresholds.select(
        bucket("since").alias("bucket"),
        F.col("since").alias("ts"),
        F.lit(1).alias("kind"),
        F.lit(0).cast("bigint").alias("n"),
        "crawl_id",
    )
    # Records sort before a marker of the same second, so ">=" includes that second.
    within = Window.partitionBy("bucket").orderBy(F.col("ts").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = (
        counts.unionByName(markers)
        .withColumn("in_bucket", F.sum("n").over(within))
        .where(F.col("kind") == 1)
    )
    # One row per day bucket: small whatever the log size.
    totals = (
        counts.select("bucket", "n")
        .unionByName(markers.select("bucket", "n"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("total"))
    )
    later_window = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select("bucket", F.coalesce(F.sum("total").over(later_window), F.lit(0)).alias("later"))
    joined = marked.join(later, on="bucket", how="left")
    new_rows = F.coalesce(F.col("in_bucket"), F.lit(0)) + F.coalesce(F.col("later"), F.lit(0))
    return joined.select("crawl_id", new_rows.cast("bigint").alias("new_rows"))


def new_row_count(records: DataFrame, runs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per crawl run, the log records whose timestamp is at or after the run's start second."""
    return count_since(records, start_second(runs), bucket_seconds)


def run_timing(runs: DataFrame) -> DataFrame:
    """Per run: start and end as text in UTC, whole elapsed seconds and the duration label."""
    seconds = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    timed = runs.select(
        "crawl_id",
        format_instant(F.col("started_at")).alias("started_text"),
        format_instant(F.col("ended_at")).alias("ended_text"),
        seconds.alias("seconds"),
    )
    return timed.withColumn("duration_label", duration_label(F.col("seconds")))


def run_throughput(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: new records, whole elapsed seconds and records per second (2 decimals)."""
    report = run_report(records, runs)
    return report.select("crawl_id", "new_rows", "seconds", "rows_per_second")


def run_report(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: timing, duration label, new records since its start and the rate per second."""
    timing = run_timing(runs)
    counts = new_row_count(records, runs)
    joined = timing.join(counts, on="crawl_id", how="left")
    return joined.select(
        "crawl_id",
        "started_text",
        "ended_text",
        "seconds",
        "duration_label",
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        rate_per_second(F.coalesce("new_rows", F.lit(0)), F.col("seconds")).alias("rows_per_second"),
    )
