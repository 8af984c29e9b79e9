"""Streaming jobs over the JSON-lines listing log folder.

Both read the folder as a file stream with the declared record schema, so each newly
arrived file is processed once; the checkpoint folder records which files are done, so
a stopped job resumes without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.catalog import clean_catalog
from vitrina.operators.runs import count_since_per_second, start_second
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.sources.log import parse_log_lines


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log folder as a stream of records (same parsing as the batch scan)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_log_lines(reader.text(log_dir), "value")


def run_stream(rows: DataFrame, take_in, checkpoint: str, available_now: bool = True):
    """Hand every micro-batch of a stream to ``take_in(batch, batch_id)``.

    With ``available_now`` the call takes in everything that has arrived and returns; otherwise
    it returns the running query.
    """
    writer = rows.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def clean_incremental(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    checkpoint: str,
    profile: ShopProfile = DEFAULT_PROFILE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep a Parquet catalogue table in step with the log folder.

    Each new log file is cleaned (unparseable prices become null) and appended; no state
    spans files, so late files are cleaned like any other.  With ``available_now`` the
    call processes everything that has arrived and returns; otherwise it returns the
    running query.
    """
    cleaned = clean_catalog(log_stream(spark, log_dir, max_files_per_trigger), profile, strict=False)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_new_rows(
    spark: SparkSession,
    log_dir: str,
    runs: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Maintain, per crawl run, the count of log records at or after its start second.

    The stream keeps a running count per record second in Spark's checkpointed state
    (bounded by the seconds the log spans, whatever its size).  After each micro-batch
    the per-run counts are derived from that state against the fixed run table and the
    output Parquet table is replaced, so replaying a batch after a restart is harmless.
    Late files count in full: nothing is dropped for lateness.
    """
    thresholds = start_second(runs)
    per_second = (
        log_stream(spark, log_dir)
        .where(F.col("timestamp").isNotNull())
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a row per second, read more than once
        counts = count_since_per_second(batch, thresholds)
        every_run = thresholds.select("crawl_id").join(counts, on="crawl_id", how="left")
        every_run.select("crawl_id", F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows")).write.mode(
            "overwrite"
        ).parquet(out_dir)
        batch.unpersist()

    writer = per_second.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if not _exists(spark, out_dir):
            # No log file has arrived yet: every run has zero new rows.
            publish(per_second.sparkSession.createDataFrame([], "timestamp bigint, n bigint"), -1)
        return query
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
