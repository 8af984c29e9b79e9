"""CSV export of the indexed catalogue.

The dialect matches a pandas ``to_csv`` of the catalogue: a header whose first cell is
empty, the 0-based index first, booleans as True/False, null and '' both as an empty
field, leading and trailing spaces kept, quotes doubled.  Executors write part files in
index order; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_frame(indexed: DataFrame, index_name: str = "row_index") -> DataFrame:
    """The export's columns: unnamed index first, booleans spelled True/False."""
    cols = [F.col(index_name).alias("")]
    for field in indexed.schema.fields:
        if field.name == index_name:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(field.name)
        cols.append(c)
    return indexed.select(*cols)


def export_catalog_csv(indexed: DataFrame, path: str, index_name: str = "row_index") -> None:
    """Overwrite ``path`` with the CSV export of an indexed catalogue, in index order."""
    csv_frame(indexed.orderBy(index_name), index_name).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_catalog_csv(spark, path: str, schema) -> DataFrame:
    """Read an export back (multi-line fields allowed); empty fields read as null."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
