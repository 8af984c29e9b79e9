"""Product views over the whole raw listing log (lenient cleaning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import products as pr
from vitrina.operators.catalog import clean_catalog
from vitrina.plans.attributes import CLEAN_CATALOG_SQL_TEMPLATE
from vitrina.plans.tables import raw_listings
from vitrina.session import stored


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalog(raw_listings(spark, tables_dir), strict=False)


def _cleaned_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue for jobs that read it twice: first a few columns, then the rows they point to."""
    return stored(_catalog(spark, tables_dir), "catalog")


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observation of every product, with observation count and first/last seen."""
    return pr.current_catalog(_cleaned_once(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price range, last price and day-over-day change of every product."""
    return pr.price_history(_cleaned_once(spark, tables_dir))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listings, stock and final-price range of every category."""
    return pr.category_price_stats(_catalog(spark, tables_dir))


# Reference SQL (DuckDB) for the product views.
_CATALOG = CLEAN_CATALOG_SQL_TEMPLATE.replace("{src}", "raw_listings")
_DAY = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"
CURRENT_CATALOG_SQL = (
    "SELECT category, name, observations, first_seen, last_seen, price, price_with_off, price_final, "
    "available, description, source, memory_type, value, unit, capacity_gb, socket FROM ("
    "SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY category, name) AS observations, "
    "min(timestamp) OVER (PARTITION BY category, name) AS first_seen, "
    "max(timestamp) OVER (PARTITION BY category, name) AS last_seen "
    f"FROM ({_CATALOG}) WHERE name IS NOT NULL "
    "WINDOW w AS (PARTITION BY category, name ORDER BY timestamp DESC NULLS LAST, price DESC NULLS LAST, "
    "price_with_off DESC NULLS LAST, price_final DESC NULLS LAST, available DESC NULLS LAST, "
    "description DESC NULLS LAST, source DESC NULLS LAST, memory_type DESC NULLS LAST, value DESC NULLS LAST, "
    "unit DESC NULLS LAST, capacity_gb DESC NULLS LAST, socket DESC NULLS LAST)) WHERE rn = 1"
)
PRICE_HISTORY_SQL = (
    "SELECT category, name, day, observations, min_price, max_price, last_price, "
    "lag(last_price) OVER (PARTITION BY category, name ORDER BY day) AS previous_price, "
    "last_price - lag(last_price) OVER (PARTITION BY category, name ORDER BY day) AS price_change FROM ("
    f"SELECT category, name, {_DAY} AS day, count(*) AS observations, min(price) AS min_price, "
    "max(price) AS max_price, arg_max(price, (timestamp, price)) FILTER (WHERE price IS NOT NULL) AS last_price "
    f"FROM ({_CATALOG}) WHERE name IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)"
)
CATEGORY_PRICE_STATS_SQL = (
    f"SELECT category, {_DAY} AS day, count(*) AS listings, "
    "CAST(count(*) FILTER (WHERE available) AS BIGINT) AS in_stock, count(price_final) AS priced, "
    "min(price_final) AS min_price_final, max(price_final) AS max_price_final "
    f"FROM ({_CATALOG}) WHERE timestamp IS NOT NULL GROUP BY ALL"
)
