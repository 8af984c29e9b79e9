"""Price analysis over the observation log.

All of it starts from hash aggregates that Spark combines map-side (per product and day or
month, per category, day and price), so a product or category seen in a large share of all rows
sends only its partial sums.  The windows that follow run over those condensed rows.

A product is told apart by its exact name, as the log has it.  Rows without a name or a
timestamp belong to no product or day and are left out unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.attributes import extract_category
from vitrina.functions.prices import final_price, parse_price
from vitrina.operators.products import utc_day
from vitrina.profile import DEFAULT_PROFILE, ShopProfile

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def priced_records(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw records with their prices as numbers: ``sale_price`` and ``price_final``."""
    list_price = parse_price(F.col("price"), profile.currency_pattern)
    sale = parse_price(F.col("price_with_off"), profile.currency_pattern)
    return raw.withColumns({"sale_price": sale, "price_final": final_price(list_price, sale)})


def category_price_quantiles(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Quartiles of the final price per category and UTC day, each a price that occurs.

    Prices are first counted by value.  These counts are a summary without error that merges by
    addition, and its size depends on how many different prices a day has, not on its rows.  A
    quantile q of n prices is the one at place ceil(q * n).
    """
    prices = priced_records(raw, profile).where("timestamp is not null and price_final is not null")
    group = [extract_category(F.col("name"), profile).alias("category"), utc_day(F.col("timestamp")).alias("day")]
    counted = prices.groupBy(*group, "price_final").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("category", "day")
    placed = counted.select(
        "category",
        "day",
        "price_final",
        F.sum("n").over(whole.orderBy("price_final")).alias("place"),
        F.sum("n").over(whole).alias("total"),
    )

    def at(q: float) -> Column:
        return F.min(F.when(F.col("place") >= F.ceil(F.col("total") * q), F.col("price_final")))

    quartiles = [at(q).alias(name) for name, q in QUARTILES.items()]
    return placed.groupBy("category", "day").agg(F.max("total").alias("priced_listings"), *quartiles)


def price_index(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Monthly price index per category, chained over the products priced in adjacent months.

    A product's price in a month is the mean of its final prices above zero.  ``change`` is the
    geometric mean of the ratios to the month before (the category's previous month with any
    price), over the ``matched`` products; without a match it is null and the index stays.
    """
    prices = priced_records(raw, profile).where("name is not null and timestamp is not null and price_final > 0")
    month = F.trunc(utc_day(F.col("timestamp")), "month")
    monthly = prices.groupBy("name", month.alias("month")).agg(F.avg("price_final").alias("price"))
    by_product = Window.partitionBy("name").orderBy("month")
    monthly = monthly.select(
        extract_category(F.col("name"), profile).alias("category"),
        "month",
        F.lag("month").over(by_product).alias("before"),
        F.ln(F.col("price") / F.lag("price").over(by_product)).alias("growth"),
    )
    # Summed by the month that a product was last priced in: one row per pair of months.
    pairs = monthly.groupBy("category", "month", "before").agg(F.count("growth").alias("n"), F.sum("growth").alias("growth"))
    months = pairs.select("category", "month").distinct()
    in_order = Window.partitionBy("category").orderBy("month")
    months = months.withColumn("before", F.lag("month").over(in_order))
    matched = months.join(pairs, ["category", "month", "before"], "left")
    growth = F.col("growth") / F.col("n")
    return matched.select(
        "category",
        "month",
        F.coalesce("n", F.lit(0)).alias("matched"),
        F.exp(growth).alias("change"),
        (100 * F.exp(F.coalesce(F.sum(growth).over(in_order), F.lit(0.0)))).alias("price_index"),
    )


def discount_check(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE, days_before: int = 30) -> DataFrame:
    """Every sale of every product, and whether it undercut the prices before it.

    A sale is a longest run of the product's observed days that all have a sale price; days
    without observations do not end it.  ``sale_price`` is the lowest one of its first day, and
    ``prior_low`` the lowest final price on the ``days_before`` calendar days before.
    ``genuine`` is null if no price is known from then.
    """
    observed = priced_records(raw, profile).where("name is not null and timestamp is not null")
    daily = observed.groupBy("name", utc_day(F.col("timestamp")).alias("day")).agg(
        F.min("sale_price").alias("sale_price"), F.min("price_final").alias("low")
    )
    by_day = Window.partitionBy("name").orderBy(F.unix_date("day"))
    on_sale = F.col("sale_price").isNotNull()
    starts = on_sale & ~F.coalesce(F.lag(on_sale).over(by_day), F.lit(False))
    marked = daily.withColumns(
        {"starts": starts, "prior_low": F.min("low").over(by_day.rangeBetween(-days_before, -1))}
    ).withColumn("sale", F.count_if(F.col("starts")).over(by_day))
    # The first day is the only one that starts the sale.
    first = [F.min(F.when(F.col("starts"), F.col(c))).alias(c) for c in ("sale_price", "prior_low")]
    sales = marked.where(on_sale).groupBy("name", "sale").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), *first)
    genuine = F.col("sale_price") < F.col("prior_low")
    return sales.select("name", "first_day", "last_day", "sale_price", "prior_low", genuine.alias("genuine"))
