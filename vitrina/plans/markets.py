"""Price and offer jobs over the whole raw listing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import descriptions, forecast, offers, prices
from vitrina.plans.attributes import (
    PRICE_SQL_TEMPLATE,
    SQL_CATEGORY,
    SQL_GB,
    SQL_MEMORY,
    SQL_SANITIZED,
    SQL_SOCKET,
    SQL_UNIT,
    SQL_VALUE,
)
from vitrina.plans.tables import raw_listings


def category_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the final price per category and UTC day."""
    return prices.category_price_quantiles(raw_listings(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index of every category over products priced in adjacent months."""
    return prices.price_index(raw_listings(spark, tables_dir))


def discount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale, compared with the product's lowest price in the 30 days before it."""
    return prices.discount_check(raw_listings(spark, tables_dir))


def cheapest_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest processor, motherboard and memory that fit, per socket and memory type."""
    return offers.cheapest_builds(raw_listings(spark, tables_dir))


def best_value_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory and SSD offers that no other beats in both capacity and price."""
    return offers.best_value_parts(raw_listings(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's price over the next 30 days, with a test on the last 30."""
    return forecast.price_forecast(raw_listings(spark, tables_dir))


def discover_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of specification in each category's descriptions."""
    return descriptions.discover_attributes(raw_listings(spark, tables_dir))


# Reference SQL (DuckDB) for these jobs.
_PRICED = (
    "SELECT name, timestamp, available, description, sale, coalesce(sale, list) AS price_final, "
    f"regexp_extract(name, '{SQL_CATEGORY}', 0) AS category, "
    "DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day FROM (SELECT *, "
    + PRICE_SQL_TEMPLATE.format(c="price")
    + " AS list, "
    + PRICE_SQL_TEMPLATE.format(c="price_with_off")
    + " AS sale FROM raw_listings)"
)
CATEGORY_PRICE_QUANTILES_SQL = (
    "SELECT category, day, count(*) AS priced_listings, quantile_disc(price_final, 0.25) AS p25, "
    "quantile_disc(price_final, 0.5) AS median, quantile_disc(price_final, 0.75) AS p75 "
    f"FROM ({_PRICED}) WHERE day IS NOT NULL AND price_final IS NOT NULL GROUP BY ALL"
)
PRICE_INDEX_SQL = (
    "WITH monthly AS (SELECT category, name, CAST(date_trunc('month', day) AS DATE) AS month, "
    f"avg(CAST(price_final AS DOUBLE)) AS price FROM ({_PRICED}) "
    "WHERE name IS NOT NULL AND day IS NOT NULL AND price_final > 0 GROUP BY ALL), "
    "months AS (SELECT *, lag(month) OVER (PARTITION BY category ORDER BY month) AS before "
    "FROM (SELECT DISTINCT category, month FROM monthly)), "
    "pairs AS (SELECT a.category, a.month, b.month AS before, ln(a.price / b.price) AS growth "
    "FROM monthly a JOIN monthly b ON a.name = b.name AND b.month < a.month), "
    "changes AS (SELECT category, month, count(growth) AS matched, exp(avg(growth)) AS change "
    "FROM months LEFT JOIN pairs USING (category, month, before) GROUP BY ALL) "
    "SELECT *, 100 * product(coalesce(change, 1)) OVER (PARTITION BY category ORDER BY month) AS price_index FROM changes"
)
DISCOUNT_CHECK_SQL = (
    f"WITH daily AS (SELECT name, day, min(sale) AS sale, min(price_final) AS low FROM ({_PRICED}) "
    "WHERE name IS NOT NULL AND day IS NOT NULL GROUP BY ALL), "
    "marked AS (SELECT *, sale IS NOT NULL AND lag(sale) OVER (PARTITION BY name ORDER BY day) IS NULL AS starts FROM daily), "
    "numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY name ORDER BY day) AS nth FROM marked), "
    "sales AS (SELECT name, min(day) AS first_day, max(day) AS last_day, min(sale) FILTER (WHERE starts) AS sale_price "
    "FROM numbered WHERE sale IS NOT NULL GROUP BY name, nth), "
    "compared AS (SELECT s.*, (SELECT min(low) FROM daily d WHERE d.name = s.name AND d.day < s.first_day "
    "AND d.day >= s.first_day - 30) AS prior_low FROM sales s) "
    "SELECT *, sale_price < prior_low AS genuine FROM compared"
)
_OFFERS = (
    "SELECT name, category, price_final, description FROM (SELECT *, max(timestamp) OVER (PARTITION BY name) AS last "
    f"FROM ({_PRICED}) WHERE name IS NOT NULL) WHERE timestamp = last AND available AND price_final IS NOT NULL"
)
CHEAPEST_BUILDS_SQL = (
    f"WITH offers AS (SELECT name, price_final AS price, regexp_extract(d, '{SQL_SOCKET}', 1) AS socket, "
    f"regexp_extract(d, '{SQL_MEMORY}', 0) AS memory_type FROM (SELECT *, {SQL_SANITIZED} AS d FROM ({_OFFERS}))), "
    "fits AS (SELECT * FROM offers WHERE socket NOT IN ('', 'Intel', 'AMD', 'LGA')), "
    "builds AS (SELECT b.socket, b.memory_type, p.name AS processor, b.name AS motherboard, m.name AS memory, "
    "CAST(p.price AS DOUBLE) + CAST(b.price AS DOUBLE) + CAST(m.price AS DOUBLE) AS total_price, "
    "row_number() OVER (PARTITION BY b.socket, b.memory_type ORDER BY p.price, p.name, b.price, b.name, m.price, m.name) AS nth "
    "FROM fits b JOIN fits p USING (socket) JOIN offers m ON m.memory_type = b.memory_type "
    "WHERE b.memory_type <> '' AND starts_with(p.name, 'Процессор ') AND starts_with(b.name, 'Материнская плата ') "
    "AND starts_with(m.name, 'Оперативная память ')) SELECT * EXCLUDE (nth) FROM builds WHERE nth = 1"
)
# A digit can stand between two commas, so the decimal commas are replaced twice.
_POINTS = r"regexp_replace({}, '([0-9]),([0-9])', '\1.\2', 'g')"
BEST_VALUE_PARTS_SQL = (
    f"WITH offers AS (SELECT category, regexp_extract(d, '{SQL_MEMORY}', 0) AS memory_type, {SQL_GB} AS capacity_gb, price_final, name "
    f"FROM (SELECT *, {SQL_VALUE} AS value, {SQL_UNIT} AS unit FROM (SELECT * EXCLUDE (description), {SQL_SANITIZED} AS d FROM ("
    f"SELECT * REPLACE ({_POINTS.format(_POINTS.format('description'))} AS description) FROM ({_OFFERS}) "
    "WHERE category IN ('Оперативная память', 'SSD')))) WHERE value IS NOT NULL) "
    "SELECT DISTINCT * FROM offers o WHERE NOT EXISTS (SELECT 1 FROM offers r WHERE r.category = o.category "
    "AND r.memory_type = o.memory_type AND r.capacity_gb >= o.capacity_gb AND r.price_final <= o.price_final "
    "AND (r.capacity_gb > o.capacity_gb OR r.price_final < o.price_final))"
)
# Decimal commas are set aside while the text is split at the others.
_SET_ASIDE = r"regexp_replace({}, '([0-9]),([0-9])', '\1' || chr(1) || '\2', 'g')"
DISCOVER_ATTRIBUTES_SQL = (
    r"WITH texts AS (SELECT DISTINCT name, regexp_replace(lower(description), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS d "
    "FROM raw_listings WHERE name IS NOT NULL AND description IS NOT NULL), "
    f"pieces AS (SELECT name, trim(replace(unnest(string_split({_SET_ASIDE.format(_SET_ASIDE.format('d'))}, ',')), chr(1), ','), ' ') AS piece FROM texts) "
    f"SELECT regexp_extract(name, '{SQL_CATEGORY}', 0) AS category, regexp_replace(piece, '[0-9]+([.,][0-9]+)?', '#', 'g') AS pattern, "
    "count(DISTINCT name) AS products, count(DISTINCT piece) AS variants FROM pieces WHERE piece <> '' GROUP BY ALL"
)
