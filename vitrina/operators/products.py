"""Product views of the observation log.

The log has one row per card seen by a crawl, so a product (its category label and
name, as cleaned) appears many times.  These views condense it:

* ``current_catalog``: the latest observation of each product, with how often and from
  when to when it was seen;
* ``price_history``: per product and UTC day, the observations, price range, the day's
  last known list price and its change from the previous observed day;
* ``category_price_stats``: per category and UTC day, listings, listings in stock and
  the range of final prices.

Every grouping of the whole log is a hash aggregate of plain numbers that Spark combines
map-side, so a product seen in a large share of all rows never sends those rows to one task.
The other fields are read only from observations in a product's last second.  The only
window runs over one row per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT_KEY = ["category", "name"]
# Fields of an observation in the order that decides "latest": time first, then the
# other values, so ties between observations of the same second are broken the same way
# on every run.
_LATEST_ORDER = [
    "timestamp",
    "price",
    "price_with_off",
    "price_final",
    "available",
    "description",
    "source",
    "memory_type",
    "value",
    "unit",
    "capacity_gb",
    "socket",
]


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch second (no session time zone involved)."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def _observed_at(catalog: DataFrame, summary: DataFrame, second: str, how: str) -> DataFrame:
    """Rows of ``summary`` (alias s) with the product's observations (alias o) in the given second."""
    same = (
        F.col("s.category").eqNullSafe(F.col("o.category"))
        & (F.col("s.name") == F.col("o.name"))
        & F.col(f"s.{second}").eqNullSafe(F.col("o.timestamp"))
    )
    return summary.alias("s").join(catalog.alias("o"), same, how)


def current_catalog(catalog: DataFrame) -> DataFrame:
    """The latest observation of each product with observation count and first/last seen.

    Rows without a name identify no product and are left out.
    """
    named = catalog.where(F.col("name").isNotNull())
    seen = named.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    last = _observed_at(named, seen, "last_seen", "inner")
    latest = F.max(F.struct(*[F.col(f"o.{c}") for c in _LATEST_ORDER])).alias("latest")
    grouped = last.groupBy(*[F.col(f"s.{c}") for c in seen.columns]).agg(latest)
    return grouped.select(
        *PRODUCT_KEY,
        "observations",
        "first_seen",
        "last_seen",
        *[F.col("latest")[c].alias(c) for c in _LATEST_ORDER if c != "timestamp"],
    )


def price_history(catalog: DataFrame) -> DataFrame:
    """Per product and UTC day: observations, min and max list price, the last list price
    of the day (from the latest observation that has one) and its change from the
    product's previous observed day."""
    observed = catalog.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    daily = observed.groupBy(*PRODUCT_KEY, utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max(F.when(F.col("price").isNotNull(), F.col("timestamp"))).alias("last_priced"),
    )
    priced = observed.where(F.col("price").isNotNull())
    last = _observed_at(priced, daily, "last_priced", "left")
    daily = last.groupBy(*[F.col(f"s.{c}") for c in daily.columns]).agg(F.max("o.price").alias("last_price"))
    by_day = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    previous = F.lag("last_price").over(by_day)
    return daily.select(
        *PRODUCT_KEY,
        "day",
        "observations",
        "min_price",
        "max_price",
        "last_price",
        previous.alias("previous_price"),
        (F.col("last_price") - previous).alias("price_change"),
    )


def category_price_stats(catalog: DataFrame) -> DataFrame:
    """Per category and UTC day: listings, listings in stock, priced listings and the
    lowest and highest final price."""
    observed = catalog.where(F.col("timestamp").isNotNull())
    return observed.groupBy("category", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("in_stock"),
        F.count("price_final").alias("priced"),
        F.min("price_final").alias("min_price_final"),
        F.max("price_final").alias("max_price_final"),
    )
