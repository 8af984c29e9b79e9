"""Tables that follow a stream and are corrected when late records arrive.

What each micro-batch brings is condensed and kept under the batch's id.  A batch that is
repeated after a stop replaces what it wrote before, so nothing is lost or counted twice.  The
result is filed by a period, and only the periods that a batch touches are computed anew, from
what all batches brought for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_batch(brought: DataFrame, batch_id: int, folder: str, period: str) -> None:
    """Keep the rows of a batch below ``folder``, filed by the column ``period``."""
    brought.write.mode("overwrite").partitionBy(period).parquet(f"{folder}/batch={batch_id}")


def periods_of(batches: Column, spark: SparkSession, schema: StructType, folder: str, period: str) -> DataFrame | None:
    """All batches' rows of the periods that the chosen ``batches`` touch; None if these have no rows.

    ``schema`` is that of the rows that were kept; null is a period too.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != period]
    stored = ", ".join([*fields, "batch bigint", f"`{period}` {schema[period].dataType.simpleString()}"])
    rows = spark.read.schema(stored).parquet(folder)
    # Periods are few, and their values stand in the folder names.
    own = [row[0] for row in rows.where(batches).select(period).distinct().collect()]
    if not own:
        return None
    named = F.col(period).isin([value for value in own if value is not None])
    return rows.where(F.coalesce(named, F.lit(None in own))).drop("batch")


def touched_periods(brought: DataFrame, batch_id: int, folder: str, period: str) -> DataFrame | None:
    """Keep the rows of a batch below ``folder``; return all batches' rows of its periods.

    ``period`` names the column that the rows are filed by; null is a period too.  A batch
    without rows returns None.
    """
    keep_batch(brought, batch_id, folder, period)
    return periods_of(F.col("batch") == batch_id, brought.sparkSession, brought.schema, folder, period)


def replace_periods(rows: DataFrame, folder: str, period: str) -> None:
    """Write the rows filed by ``period``, replacing the periods that they name and no others."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(period).parquet(folder)
