"""The growing log as a table without repeats, filed by day.

Every micro-batch counts its repeated records and keeps the counts under its id; the days that
it touches are then summed anew over all batches and replace the written ones.  Other days are
neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.products import utc_day
from vitrina.streaming.batches import replace_periods, touched_periods
from vitrina.streaming.log_jobs import log_stream, run_stream

COMPACT_COLUMNS = [*schemas.RAW_COLUMNS, "day", "copies"]


def compact_records(records: DataFrame) -> DataFrame:
    """One row per distinct record with its UTC day and how often it occurs.

    Records are equal if all seven fields are, null included.  Records of nulls only, among them
    those of unreadable lines, are left out.
    """
    filled = records.where(F.coalesce(*[F.col(c).cast("string") for c in schemas.RAW_COLUMNS]).isNotNull())
    counted = filled.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("day", utc_day(F.col("timestamp"))).select(COMPACT_COLUMNS)


def _take_in(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    counts = touched_periods(compact_records(batch), batch_id, f"{table_dir}/batches", "day")
    if counts is not None:
        replace_periods(counts.groupBy(*schemas.RAW_COLUMNS, "day").agg(F.sum("copies").alias("copies")), f"{table_dir}/days", "day")


def stream_compact_log(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the compact table below ``table_dir`` in step with the log folder; see ``read_compact_log``.

    Neither restarts nor the order or grouping of files change the table.
    """
    spark.createDataFrame([], f"{_fields()}, day date").write.mode("ignore").parquet(f"{table_dir}/days")
    records = log_stream(spark, log_dir, max_files_per_trigger)
    return run_stream(records, lambda batch, batch_id: _take_in(batch, batch_id, table_dir), checkpoint, available_now)


def _fields() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW.fields) + ", copies bigint"


def read_compact_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The compact table; a filter on ``day`` reads only those days."""
    return spark.read.schema(f"{_fields()}, day date").parquet(f"{table_dir}/days").select(COMPACT_COLUMNS)
