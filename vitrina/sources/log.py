"""The JSON-lines listing log: append, scan, and the same parsing over a table of lines.

Every record is one JSON object per line.  One parser with the declared seven-field schema
serves log files, streams of them and tables of lines: a line holding an array of objects
gives one row per object, a blank line gives nothing, and any other line (truncated, two
objects glued together, text after the object) gives one row of nulls, so corrupt lines are
never silently lost from counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from vitrina import schemas

# Lines of white space only, in any script, are no records.
_BLANK = r"(?U)^\s*\z"
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def append_raw(records: DataFrame, path: str) -> None:
    """Append records to the log folder: one UTF-8 JSON object per line, nulls written out.

    Earlier files are never touched; appending the same rows twice stores them twice.
    """
    (
        records.select(*schemas.RAW_COLUMNS)
        .write.mode("append")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under the log folder with the declared record schema."""
    return parse_log_lines(spark.read.option("recursiveFileLookup", "true").text(path), "value")


def _parsed_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    line = F.col(column)
    # The line stands as the only element of two arrays, with a field after them.  If it holds
    # more than one value there are more elements, and if its brackets don't match, the reader
    # does not get to the last field.
    wrapped = F.concat(F.lit('{"line":[['), line, F.lit(']],"end_of_line":true}'))

    def read(kind: DataType) -> Column:
        schema = StructType().add("line", ArrayType(ArrayType(kind))).add("end_of_line", "boolean")
        found = F.from_json(wrapped, schema, _STRICT_JSON)
        values = F.get(found["line"], 0)
        return F.when(found["end_of_line"] & (F.size(found["line"]) == 1) & (F.size(values) == 1), values)

    records = F.when(line.rlike(r"(?U)^\s*\["), F.get(read(ArrayType(schemas.RAW)), 0)).otherwise(read(schemas.RAW))
    readable = ~F.exists(records, lambda r: r.isNull())
    return lines.where(~line.rlike(_BLANK)).withColumn("_records", F.when(readable, records))


def parse_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Records of a table or stream of log lines."""
    parsed = _parsed_lines(lines, column)
    null_record = F.array(F.lit(None).cast(schemas.RAW))
    exploded = parsed.select(F.explode(F.coalesce("_records", null_record)).alias("r"))
    return exploded.select(*[F.col("r")[name].alias(name) for name in schemas.RAW_COLUMNS])


def placed_records(lines: DataFrame) -> DataFrame:
    """Records of a table of log lines with their file, line number and position in the line."""
    exploded = _parsed_lines(lines).select("log_file", "line_no", F.posexplode("_records").alias("position", "r"))
    return exploded.select("log_file", "line_no", "position", *[F.col("r")[name].alias(name) for name in schemas.RAW_COLUMNS])


def corrupt_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are neither blank nor a JSON object or array of objects."""
    parsed = _parsed_lines(lines, column)
    return parsed.where(F.col("_records").isNull()).drop("_records")
