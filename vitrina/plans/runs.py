"""Run-report jobs over the crawl runs and the listing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import runs as rn
from vitrina.plans.tables import LOG_LINE_KIND_SQL, LOG_RECORDS_SQL, crawl_runs, log_lines, log_records
from vitrina.sources.log import corrupt_log_lines as corrupt


def new_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, the log records at or after its start second."""
    return rn.new_row_count(log_records(spark, tables_dir), crawl_runs(spark, tables_dir))


def run_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, start and end text, whole elapsed seconds and the duration label."""
    return rn.run_timing(crawl_runs(spark, tables_dir))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, new records per whole elapsed second."""
    return rn.run_throughput(log_records(spark, tables_dir), crawl_runs(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, timing, new records and the rate per second."""
    return rn.run_report(log_records(spark, tables_dir), crawl_runs(spark, tables_dir))


def corrupt_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that are neither blank nor a readable record."""
    return corrupt(log_lines(spark, tables_dir)).select("log_file", "line_no", "line")


# Reference SQL (DuckDB) for the run-report jobs.
_RUN_TIMING = (
    "SELECT crawl_id, strftime(timezone('UTC', started_at), '%d.%m.%Y, %H:%M:%S') AS started_text, "
    "strftime(timezone('UTC', ended_at), '%d.%m.%Y, %H:%M:%S') AS ended_text, "
    "CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS seconds FROM crawl_runs"
)
RUN_TIMING_SQL = (
    "SELECT crawl_id, started_text, ended_text, seconds, CASE WHEN seconds < 60 THEN seconds || ' секунд' "
    "ELSE (seconds // 60) || ' минут ' || (seconds % 60) || ' секунд' END AS duration_label "
    f"FROM ({_RUN_TIMING})"
)
NEW_ROW_COUNTS_SQL = (
    "SELECT r.crawl_id, CAST(count(l.timestamp) AS BIGINT) AS new_rows FROM "
    "(SELECT crawl_id, CAST(floor(epoch_us(started_at) / 1000000) AS BIGINT) AS since FROM crawl_runs) r "
    f"LEFT JOIN ({LOG_RECORDS_SQL}) l ON l.timestamp >= r.since GROUP BY r.crawl_id"
)
RUN_REPORT_SQL = (
    "SELECT t.crawl_id, t.started_text, t.ended_text, t.seconds, t.duration_label, n.new_rows, "
    "CASE WHEN t.seconds IS NULL OR t.seconds = 0 THEN NULL "
    "ELSE CAST(round(CAST(n.new_rows AS DECIMAL(38, 10)) / t.seconds, 2) AS DOUBLE) END AS rows_per_second "
    f"FROM ({RUN_TIMING_SQL}) t JOIN ({NEW_ROW_COUNTS_SQL}) n USING (crawl_id)"
)
RUN_THROUGHPUT_SQL = f"SELECT crawl_id, new_rows, seconds, rows_per_second FROM ({RUN_REPORT_SQL})"
CORRUPT_LOG_LINES_SQL = f"SELECT log_file, line_no, line FROM ({LOG_LINE_KIND_SQL}) WHERE kind = 'corrupt'"
