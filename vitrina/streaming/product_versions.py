"""A history of every product's price and availability that follows the growing log.

The table has one row per version: a longest run of observed seconds with the same state.  Late
log files split, extend or join versions that are already written, so three tables are kept:

* ``observed``: each product's state per second, as every micro-batch brought it;
* ``runs``: versions within one calendar month, filed by month;
* ``versions``: the runs of all months joined, which is the result.

A micro-batch only files what it observed.  Then the runs of the months that its records name are
computed from all that was observed in them, and all runs are joined; this reads those months and
the short history, not the log.  A call that takes in what has arrived does so once, after its last
micro-batch, so a long log in many micro-batches does not rewrite the table for each.  A second's state is a minimum and a logical or, so repeated lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrina.operators.prices import priced_records
from vitrina.operators.products import utc_day
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.streaming.batches import keep_batch, periods_of, replace_periods
from vitrina.streaming.log_jobs import log_stream, run_stream

_RUN = "name string, valid_from bigint, last_seen bigint, price_final float, available boolean"


def observed_seconds(records: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each product's state per observed second, as a run of one second.

    The price is the lowest known of that second's records; the product is available if any
    record says so.  Records without name or timestamp are left out.
    """
    priced = priced_records(records.where("name is not null and timestamp is not null"), profile)
    return _merged_seconds(priced.withColumn("valid_from", F.col("timestamp")), ["name"])


def _merged_seconds(states: DataFrame, key: list[str]) -> DataFrame:
    merged = states.groupBy(*key, "valid_from").agg(
        F.min("price_final").alias("price_final"), F.coalesce(F.max("available"), F.lit(False)).alias("available")
    )
    return merged.select(*key, "valid_from", F.col("valid_from").alias("last_seen"), "price_final", "available")


def joined_runs(runs: DataFrame, key: list[str]) -> DataFrame:
    """Join neighbouring runs of a key that have the same state; runs must not overlap."""
    by_time = Window.partitionBy(*key).orderBy("valid_from")
    state = F.struct("price_final", "available")
    begins = ~F.lag(state).over(by_time).eqNullSafe(state)
    numbered = runs.withColumn("begins", begins).withColumn("nth", F.count_if(F.col("begins")).over(by_time))
    # All rows of a run have the same state.
    return numbered.groupBy(*key, "nth").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("last_seen").alias("last_seen"),
        F.min("price_final").alias("price_final"),
        F.max("available").alias("available"),
    ).drop("nth")


def versions_of(runs: DataFrame) -> DataFrame:
    """The version table: runs joined, each valid until the next begins."""
    until = F.lead("valid_from").over(Window.partitionBy("name").orderBy("valid_from"))
    return joined_runs(runs, ["name"]).select("name", "valid_from", until.alias("valid_to"), "last_seen", "price_final", "available")


def product_versions(records: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """The version table of a whole log at once."""
    return versions_of(observed_seconds(records, profile))


def _take_in(batch: DataFrame, batch_id: int, table_dir: str, profile: ShopProfile) -> None:
    month = F.date_format(utc_day(F.col("valid_from")), "yyyyMM").cast("int")
    keep_batch(observed_seconds(batch, profile).withColumn("month", month), batch_id, f"{table_dir}/observed", "month")


def _publish(spark: SparkSession, table_dir: str, taken: list[int]) -> None:
    """Bring the version table up to date with the batches just taken in and any that a stopped run left."""
    published = spark.read.schema("batch bigint").parquet(f"{table_dir}/published").first()[0]
    later = F.col("batch") >= min([published + 1, *taken])
    seconds = periods_of(later, spark, StructType.fromDDL(f"{_RUN}, month int"), f"{table_dir}/observed", "month")
    if seconds is not None:
        in_month = ["month", "name"]
        replace_periods(joined_runs(_merged_seconds(seconds, in_month), in_month), f"{table_dir}/runs", "month")
        runs = spark.read.schema(f"{_RUN}, month int").parquet(f"{table_dir}/runs")
        versions_of(runs).write.mode("overwrite").parquet(f"{table_dir}/versions")
    if taken:
        _mark_published(spark, table_dir, max(taken), "overwrite")


def _mark_published(spark: SparkSession, table_dir: str, batch_id: int, mode: str) -> None:
    spark.range(batch_id, batch_id + 1).toDF("batch").coalesce(1).write.mode(mode).parquet(f"{table_dir}/published")


def stream_product_versions(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    checkpoint: str,
    profile: ShopProfile = DEFAULT_PROFILE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep ``table_dir/versions`` in step with the log folder.

    Neither restarts nor the order or grouping of files change the table.  It exists, without
    rows, before the first record.  With ``available_now`` it is brought up to date once, before the
    call returns; otherwise after every micro-batch.
    """
    versions_of(spark.createDataFrame([], _RUN)).write.mode("ignore").parquet(f"{table_dir}/versions")
    keep_batch(spark.createDataFrame([], f"{_RUN}, month int"), -1, f"{table_dir}/observed", "month")
    _mark_published(spark, table_dir, -1, "ignore")
    taken: list[int] = []

    def take_in(batch: DataFrame, batch_id: int) -> None:
        _take_in(batch, batch_id, table_dir, profile)
        if available_now:
            taken.append(batch_id)
        else:
            _publish(spark, table_dir, [batch_id])

    query = run_stream(log_stream(spark, log_dir, max_files_per_trigger), take_in, checkpoint, available_now)
    if available_now:
        _publish(spark, table_dir, taken)
    return query
