"""Column-level jobs over the raw listing log: one output row per raw row, repeats kept.

Each is a single map-only projection of built-in expressions over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.attributes import (
    capacity_gb,
    capacity_match,
    capacity_unit_of,
    capacity_value_of,
    extract_capacity_unit,
    extract_capacity_value,
    extract_category,
    extract_memory_type,
    extract_socket,
    residual_description,
    sanitize_description,
    strip_category,
)
from vitrina.functions.prices import final_price, parse_price
from vitrina.operators.runs import rows_since
from vitrina.plans.tables import raw_listings

# Instant used by the "rows since" job: 2026-07-01 00:00:00 UTC in epoch seconds.
SINCE_MID_2026 = 1782864000


def _sanitized(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_listings(spark, tables_dir)
    return raw.select(sanitize_description(F.col("description")).alias("description"))


def sanitized_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_description, description: quotes and commas replaced by blanks."""
    raw = raw_listings(spark, tables_dir)
    return raw.select(
        F.col("description").alias("raw_description"),
        sanitize_description(F.col("description")).alias("description"),
    )


def memory_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """description (sanitized), memory_type."""
    d = _sanitized(spark, tables_dir)
    return d.select("description", extract_memory_type(F.col("description")).alias("memory_type"))


def capacity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """description (sanitized), value: number of the first GB/TB mention."""
    d = _sanitized(spark, tables_dir)
    return d.select("description", extract_capacity_value(F.col("description")).alias("value"))


def capacity_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """description (sanitized), unit of the first GB/TB mention."""
    d = _sanitized(spark, tables_dir)
    return d.select("description", extract_capacity_unit(F.col("description")).alias("unit"))


def capacities_gb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, unit, capacity_gb."""
    d = _sanitized(spark, tables_dir)
    matched = d.withColumn("_capacity", capacity_match(F.col("description")))
    vu = matched.select(
        capacity_value_of(F.col("_capacity")).alias("value"),
        capacity_unit_of(F.col("_capacity"), F.col("description")).alias("unit"),
    )
    return vu.select("value", "unit", capacity_gb(F.col("value"), F.col("unit")).alias("capacity_gb"))


def sockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """description (sanitized), socket."""
    d = _sanitized(spark, tables_dir)
    return d.select("description", extract_socket(F.col("description")).alias("socket"))


def residual_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_description, description with every socket, capacity and memory mention deleted."""
    raw = raw_listings(spark, tables_dir)
    return raw.select(
        F.col("description").alias("raw_description"),
        residual_description(sanitize_description(F.col("description"))).alias("description"),
    )


def catalog_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hardware attribute of every description in one pass."""
    raw = raw_listings(spark, tables_dir)
    staged = raw.select(
        F.col("description").alias("raw_description"),
        sanitize_description(F.col("description")).alias("_desc"),
    )
    d = F.col("_desc")
    matched = staged.withColumn("_capacity", capacity_match(d))
    attrs = matched.select(
        "raw_description",
        extract_memory_type(d).alias("memory_type"),
        capacity_value_of(F.col("_capacity")).alias("value"),
        capacity_unit_of(F.col("_capacity"), d).alias("unit"),
        extract_socket(d).alias("socket"),
        residual_description(d).alias("residual"),
    )
    return attrs.select(
        "raw_description",
        "memory_type",
        "value",
        "unit",
        capacity_gb(F.col("value"), F.col("unit")).alias("capacity_gb"),
        "socket",
        "residual",
    )


def parsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price_text, sale_text, price, price_with_off (unparseable texts give null)."""
    raw = raw_listings(spark, tables_dir)
    return raw.select(
        F.col("price").alias("price_text"),
        F.col("price_with_off").alias("sale_text"),
        parse_price(F.col("price")).alias("price"),
        parse_price(F.col("price_with_off")).alias("price_with_off"),
    )


def final_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price, price_with_off, price_final."""
    raw = raw_listings(spark, tables_dir)
    p = raw.select(
        parse_price(F.col("price")).alias("price"),
        parse_price(F.col("price_with_off")).alias("price_with_off"),
    )
    return p.select("price", "price_with_off", final_price(F.col("price"), F.col("price_with_off")).alias("price_final"))


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_name, category."""
    raw = raw_listings(spark, tables_dir)
    return raw.select(F.col("name").alias("raw_name"), extract_category(F.col("name")).alias("category"))


def stripped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_name, name without its category label."""
    raw = raw_listings(spark, tables_dir)
    return raw.select(F.col("name").alias("raw_name"), strip_category(F.col("name")).alias("name"))


def rows_since_mid_2026(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows observed from 2026-07-01 UTC on."""
    return rows_since(raw_listings(spark, tables_dir), SINCE_MID_2026)


# Reference SQL (DuckDB dialect) stating the same results over the same tables.
# RE2's \s lacks the vertical tab that Java's \s has, so blanks are spelled out.
_BLANK = r"[\t\n\x0B\f\r ]"
SQL_SANITIZED = "translate(description, '\",', '  ')"
_SQL_CAPACITY = r"((?:\d+\.)?\d+)" + _BLANK + r"?(ГБ|ТБ)"
SQL_SOCKET = "сокет(?:" + _BLANK + "(?:Intel|AMD))?" + _BLANK + r"([\d\w]+)"
SQL_MEMORY = r"G?DDR\dX?|HBM\d?\w?"
SQL_CATEGORY = "^(Оперативная память|Процессор|SSD|Материнская плата|Видеокарта)"
SQL_VALUE = f"TRY_CAST(NULLIF(regexp_extract(d, '{_SQL_CAPACITY}', 1), '') AS FLOAT)"
SQL_UNIT = f"regexp_extract(d, '{_SQL_CAPACITY}', 2)"
SQL_GB = "CASE WHEN unit = 'ТБ' THEN round(CAST(value AS DOUBLE) * 1024) ELSE CAST(value AS DOUBLE) END"
_SQL_RESIDUAL = (
    f"regexp_replace(regexp_replace(regexp_replace(d, '{SQL_SOCKET}', '', 'g'), "
    f"'{_SQL_CAPACITY}', '', 'g'), '{SQL_MEMORY}', '', 'g')"
)
# Price text to float: delete 'руб' plus one non-line-break character, then ASCII blanks,
# then accept only a plain decimal number.
_SQL_REST = "regexp_replace(regexp_replace({c}, 'руб[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]', '', 'g'), '" + _BLANK + "', '', 'g')"
PRICE_SQL_TEMPLATE = (
    "CASE WHEN regexp_full_match(" + _SQL_REST + r", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(" + _SQL_REST + " AS FLOAT) END"
)

SANITIZED_DESCRIPTIONS_SQL = f"SELECT description AS raw_description, {SQL_SANITIZED} AS description FROM raw_listings"
MEMORY_TYPES_SQL = (
    f"SELECT d AS description, regexp_extract(d, '{SQL_MEMORY}', 0) AS memory_type "
    f"FROM (SELECT {SQL_SANITIZED} AS d FROM raw_listings)"
)
CAPACITY_VALUES_SQL = f"SELECT d AS description, {SQL_VALUE} AS value FROM (SELECT {SQL_SANITIZED} AS d FROM raw_listings)"
CAPACITY_UNITS_SQL = f"SELECT d AS description, {SQL_UNIT} AS unit FROM (SELECT {SQL_SANITIZED} AS d FROM raw_listings)"
CAPACITIES_GB_SQL = (
    f"SELECT value, unit, {SQL_GB} AS capacity_gb FROM "
    f"(SELECT {SQL_VALUE} AS value, {SQL_UNIT} AS unit FROM (SELECT {SQL_SANITIZED} AS d FROM raw_listings))"
)
SOCKETS_SQL = (
    f"SELECT d AS description, regexp_extract(d, '{SQL_SOCKET}', 1) AS socket "
    f"FROM (SELECT {SQL_SANITIZED} AS d FROM raw_listings)"
)
RESIDUAL_DESCRIPTIONS_SQL = (
    f"SELECT raw_description, {_SQL_RESIDUAL} AS description "
    f"FROM (SELECT description AS raw_description, {SQL_SANITIZED} AS d FROM raw_listings)"
)
CATALOG_ATTRIBUTES_SQL = (
    f"SELECT raw_description, memory_type, value, unit, {SQL_GB} AS capacity_gb, socket, residual FROM ("
    f"SELECT raw_description, regexp_extract(d, '{SQL_MEMORY}', 0) AS memory_type, {SQL_VALUE} AS value, "
    f"{SQL_UNIT} AS unit, regexp_extract(d, '{SQL_SOCKET}', 1) AS socket, {_SQL_RESIDUAL} AS residual "
    f"FROM (SELECT description AS raw_description, {SQL_SANITIZED} AS d FROM raw_listings))"
)
PARSED_PRICES_SQL = (
    "SELECT price AS price_text, price_with_off AS sale_text, "
    + PRICE_SQL_TEMPLATE.format(c="price")
    + " AS price, "
    + PRICE_SQL_TEMPLATE.format(c="price_with_off")
    + " AS price_with_off FROM raw_listings"
)
FINAL_PRICES_SQL = (
    "SELECT price, price_with_off, coalesce(price_with_off, price) AS price_final FROM (SELECT "
    + PRICE_SQL_TEMPLATE.format(c="price")
    + " AS price, "
    + PRICE_SQL_TEMPLATE.format(c="price_with_off")
    + " AS price_with_off FROM raw_listings)"
)
CATEGORIES_SQL = f"SELECT name AS raw_name, regexp_extract(name, '{SQL_CATEGORY}', 0) AS category FROM raw_listings"
STRIPPED_NAMES_SQL = f"SELECT name AS raw_name, regexp_replace(name, '{SQL_CATEGORY}', '') AS name FROM raw_listings"
ROWS_SINCE_MID_2026_SQL = f"SELECT * FROM raw_listings WHERE timestamp >= {SINCE_MID_2026}"

# The fourteen catalogue columns of any view ``src`` with the seven record fields.
CLEAN_CATALOG_SQL_TEMPLATE = (
    "SELECT available, " + _SQL_RESIDUAL + " AS description, regexp_replace(name, '" + SQL_CATEGORY + "', '') AS name, "
    "price, price_with_off, source, timestamp, coalesce(price_with_off, price) AS price_final, "
    "regexp_extract(name, '" + SQL_CATEGORY + "', 0) AS category, "
    "regexp_extract(d, '" + SQL_MEMORY + "', 0) AS memory_type, value, unit, " + SQL_GB + " AS capacity_gb, "
    "regexp_extract(d, '" + SQL_SOCKET + "', 1) AS socket FROM ("
    "SELECT *, " + SQL_VALUE + " AS value, " + SQL_UNIT + " AS unit FROM ("
    "SELECT available, " + SQL_SANITIZED + " AS d, name, "
    + PRICE_SQL_TEMPLATE.format(c="price") + " AS price, " + PRICE_SQL_TEMPLATE.format(c="price_with_off") + " AS price_with_off, "
    "source, timestamp FROM {src}))"
)
CATALOG_ORDER_SQL = (
    "category ASC NULLS FIRST, price DESC NULLS LAST, available ASC NULLS FIRST, description ASC NULLS FIRST, "
    "name ASC NULLS FIRST, price_with_off ASC NULLS FIRST, source ASC NULLS FIRST, timestamp ASC NULLS FIRST, "
    "price_final ASC NULLS FIRST, memory_type ASC NULLS FIRST, value ASC NULLS FIRST, unit ASC NULLS FIRST, "
    "capacity_gb ASC NULLS FIRST, socket ASC NULLS FIRST"
)
