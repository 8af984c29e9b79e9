"""Reading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina import schemas
from vitrina.sources.log import parse_log_lines


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation log loaded with the record schema."""
    return spark.read.schema(schemas.RAW).parquet(f"{tables_dir.rstrip('/')}/raw_listings.parquet")


def fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listing pages with the declared page schema."""
    return spark.read.schema(schemas.PAGES).parquet(f"{tables_dir.rstrip('/')}/fetched_pages.parquet")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON-lines log kept as a table of physical lines."""
    return spark.read.schema(schemas.LOG_LINES).parquet(f"{tables_dir.rstrip('/')}/log_lines.parquet")


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the line table, parsed exactly as a scan of the log files would."""
    return parse_log_lines(log_lines(spark, tables_dir))


def crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl runs with their start and end instants."""
    return spark.read.schema(schemas.CRAWL_RUNS).parquet(f"{tables_dir.rstrip('/')}/crawl_runs.parquet")


def shop_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's crawl categories."""
    return spark.read.schema(schemas.CATEGORIES).parquet(f"{tables_dir.rstrip('/')}/shop_categories.parquet")


# Reference SQL (DuckDB): the records of the line table, as a scan of the log files reads
# them.  Blank lines give nothing; an object gives one record; an array of objects gives
# one record per object; any other line gives one record of nulls.
_RECORD_TYPE = (
    "STRUCT(timestamp BIGINT, source VARCHAR, name VARCHAR, price VARCHAR, "
    "price_with_off VARCHAR, available BOOLEAN, description VARCHAR)"
)
_RECORD_JSON = (
    '{"timestamp":"BIGINT","source":"VARCHAR","name":"VARCHAR","price":"VARCHAR",'
    '"price_with_off":"VARCHAR","available":"BOOLEAN","description":"VARCHAR"}'
)
LOG_LINE_KIND_SQL = (
    "SELECT log_file, line_no, line, CASE "
    "WHEN regexp_full_match(line, '[\\s\\v\\x{85}\\p{Z}]*') THEN 'blank' "
    "WHEN NOT json_valid(line) THEN 'corrupt' "
    "WHEN json_type(line) = 'OBJECT' THEN 'object' "
    "WHEN json_type(line) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
    "json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) THEN 'array' "
    "ELSE 'corrupt' END AS kind FROM log_lines"
)
LOG_RECORDS_SQL = (
    "SELECT r.timestamp, r.source, r.name, r.price, r.price_with_off, r.available, r.description FROM ("
    "SELECT unnest(CASE kind "
    f"WHEN 'object' THEN [from_json(line, '{_RECORD_JSON}')] "
    f"WHEN 'array' THEN from_json(line, '[{_RECORD_JSON}]') "
    f"ELSE [CAST(NULL AS {_RECORD_TYPE})] END) AS r "
    f"FROM ({LOG_LINE_KIND_SQL}) WHERE kind <> 'blank')"
)
