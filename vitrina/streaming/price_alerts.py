"""Alerts when a product is cheaper than ever seen before in the arriving log.

The log is kept as a table of lines, so every record has a place: its file, line and position in
the line.  A record is an alert if its final price is below all of the product's earlier ones.
Only the first record of each price can be, so records are first reduced to one per product and
price; what follows no longer depends on how often a product was seen.

Each micro-batch writes its alerts and the new lowest prices under its own id.  A batch that is
repeated after a stop sees only earlier batches and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.prices import priced_records
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.sources.log import placed_records
from vitrina.streaming.log_jobs import run_stream

_PLACE = ["log_file", "line_no", "position"]
_ALERT = ["log_file", "line_no", "name", "timestamp", "available", "price_final", "previous_low"]
_LOWS = "name string, low float, batch bigint"


def price_drops(lines: DataFrame, lows: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """The records of ``lines`` that begin a new lowest price, with the lowest one before.

    ``lows`` has the lowest price per product (name, low) before these lines.  The first record
    of a product that is not in it has a null ``previous_low``; it is no alert.
    """
    priced = priced_records(placed_records(lines), profile).where("name is not null and price_final is not null")
    first = F.min(F.struct(*_PLACE, "timestamp", "available")).alias("first")
    prices = priced.groupBy("name", "price_final").agg(first).select("name", "price_final", "first.*")
    earlier = Window.partitionBy("name").orderBy(*_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    low = F.least(F.min("price_final").over(earlier), F.col("low"))  # least skips nulls
    found = prices.join(lows.select("name", "low"), "name", "left").withColumn("previous_low", low)
    return found.where("previous_low is null or price_final < previous_low").select(_ALERT)


def _take_in(batch: DataFrame, batch_id: int, table_dir: str, profile: ShopProfile) -> None:
    spark = batch.sparkSession
    before = spark.read.schema(_LOWS).parquet(f"{table_dir}/lows").where(F.col("batch") < batch_id)
    drops = price_drops(batch, before.groupBy("name").agg(F.min("low").alias("low")), profile)
    drops.write.mode("overwrite").parquet(f"{table_dir}/drops/batch={batch_id}")
    written = spark.read.schema(drops.schema).parquet(f"{table_dir}/drops/batch={batch_id}")
    lows = written.groupBy("name").agg(F.min("price_final").alias("low"))
    lows.write.mode("overwrite").parquet(f"{table_dir}/lows/batch={batch_id}")


def stream_price_alerts(
    spark: SparkSession,
    lines_dir: str,
    table_dir: str,
    checkpoint: str,
    profile: ShopProfile = DEFAULT_PROFILE,
    available_now: bool = True,
):
    """Watch a folder of Parquet files of log lines; see ``read_price_alerts`` for what it finds.

    Within a micro-batch records are taken in the order of their files and lines; a file that
    arrives later counts as later.
    """
    spark.createDataFrame([], "name string, low float").write.mode("ignore").parquet(f"{table_dir}/lows/batch=-1")
    lines = spark.readStream.schema(schemas.LOG_LINES).option("recursiveFileLookup", "true").parquet(lines_dir)
    return run_stream(lines, lambda batch, batch_id: _take_in(batch, batch_id, table_dir, profile), checkpoint, available_now)


def read_price_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All alerts so far; what is there is never taken back."""
    schema = (
        "log_file string, line_no bigint, name string, timestamp bigint, available boolean, price_final float, previous_low float"
    )
    return spark.read.schema(f"{schema}, batch bigint").parquet(f"{table_dir}/drops").where("previous_low is not null").drop("batch")
