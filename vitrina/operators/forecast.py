"""Price forecasts per product, tested on the last period.

A forecast mixes a product's last price with an average of its earlier ones in which older days
count less.  How fast they fade and how much the last price weighs is chosen from a few
settings: those that would have forecast the period before best, over all products.  No row of
a period takes part in its own forecast.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.prices import priced_records
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.session import stored

HALF_LIVES = (10, 40, 160)  # days
LAST_WEIGHTS = (0.0, 0.25, 0.5, 0.75)
# The last price alone, and every mixture; the first one is used while there is no test.
SETTINGS = [(HALF_LIVES[0], 1.0), *product(HALF_LIVES, LAST_WEIGHTS)]


def _daily_prices(raw: DataFrame, profile: ShopProfile) -> DataFrame:
    """Per product and UTC day: number and sum of prices, and the lowest one of its last second."""
    prices = priced_records(raw, profile).where("name is not null and timestamp is not null and price_final > 0")
    seconds = prices.groupBy("name", "timestamp").agg(
        F.min("price_final").alias("low"), F.count(F.lit(1)).alias("n"), F.sum(F.col("price_final").cast("double")).alias("total")
    )
    day = F.floor(F.col("timestamp") / 86400).cast("int")
    return seconds.groupBy("name", day.alias("day")).agg(
        F.max_by("low", "timestamp").alias("last"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _levels(daily: DataFrame, before: int) -> DataFrame:
    """Per product, its last price before a day and the faded averages by half-life."""
    known = daily.where(F.col("day") < before)
    age = F.lit(before) - F.col("day")

    def faded(half_life: int) -> Column:
        weight = F.pow(F.lit(0.5), age / half_life)
        return F.sum(F.col("total") * weight) / F.sum(F.col("n") * weight)

    return known.groupBy("name").agg(F.max_by("last", "day").alias("last_price"), *[faded(h).alias(f"faded_{h}") for h in HALF_LIVES])


def _forecast(setting: tuple[int, float]) -> Column:
    half_life, weight = setting
    # A weight of 0.5 ** age vanishes for very old prices; the last one then stands for them.
    level = F.nanvl(F.coalesce(f"faded_{half_life}", "last_price"), F.col("last_price").cast("double"))
    return weight * F.col("last_price") + (1 - weight) * level


def _actual(daily: DataFrame, first: int, days: int) -> DataFrame:
    within = daily.where(F.col("day").between(first, first + days - 1))
    return within.groupBy("name").agg((F.sum("total") / F.sum("n")).alias("actual"))


def _best_setting(daily: DataFrame, first: int, days: int) -> tuple[int, float]:
    """The setting with the smallest mean relative error in the period from ``first``."""
    tested = _levels(daily, first).join(_actual(daily, first, days), "name")
    errors = tested.agg(*[F.avg(F.abs(_forecast(s) - F.col("actual")) / F.col("actual")) for s in SETTINGS]).first()
    return min(zip(errors, SETTINGS), key=lambda pair: pair[0])[1] if errors[0] is not None else SETTINGS[0]


def price_forecast(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE, days: int = 30) -> DataFrame:
    """Forecast every product's mean price over the next ``days`` days.

    The last ``days`` days of the log are the test: ``backtest`` forecasts them from earlier rows,
    ``actual`` is the mean price that followed and ``last_price`` the last one before.
    """
    daily = stored(_daily_prices(raw, profile), "daily-prices")
    last_day = daily.agg(F.max("day")).first()[0] or 0
    first = last_day - days + 1
    earlier, now = _best_setting(daily, first - days, days), _best_setting(daily, first, days)
    test = _levels(daily, first).select("name", "last_price", _forecast(earlier).alias("backtest"))
    ahead = _levels(daily, last_day + 1).select("name", _forecast(now).alias("forecast"))
    joined = ahead.join(test, "name", "left").join(_actual(daily, first, days), "name", "left")
    return joined.select("name", "last_price", "actual", "backtest", "forecast")
