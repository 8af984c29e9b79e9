"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it left, as a table, and applies one
operator: documents of low quality go, one document of each group of near-duplicates stays,
passages that occur earlier are cut out, documents that contain benchmark items go, and the
rest is packed into token sequences.  All stages but the last return the columns of their
input.  Labels and benchmark items are read from the tables folder.

Every row is a document of its own, also if its id is null or stands in other rows.  Further
columns pass through unchanged, whatever their names; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import decontamination, jaccard, packing, quality, repeats
from vitrina.llm.tokens import default_tokenizer
from vitrina.session import stored, work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _carries_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, with columns it does not know under neutral names, so that none clashes with its own."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "n_chars") else f"carried_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), tables_dir).toDF(*docs.columns)

    return renamed


@_carries_columns
def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose best grade is more likely than not.

    All documents stay if the labels teach nothing: none belongs to a document, or too few do.
    """
    model = quality.train_grades(docs, quality.label_grades(_table(spark, tables_dir, "labels")), n_grades=3)
    if not model.weights.any():
        return docs
    return quality.score_grades(docs, model).where("top_probability >= 0.5").select(docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents with ``row_id``: unique, never null and in the order of doc_id, nulls last.

    It is doc_id itself if that is unique; else the rows are sorted, numbered and stored, so
    that every reader sees the same numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    # The second sort key lets rows that share an id go to several tasks.
    dealt = docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "row_id")
    return stored(dealt.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")


@_carries_columns
def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    rows = with_row_ids(docs)
    copies = jaccard.similarity_components(rows, "row_id").where("doc_id <> component_id")
    return rows.join(copies.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


@_carries_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier; their lengths follow."""
    rows = with_row_ids(docs)
    cut = repeats.remove_repeats(rows, "row_id", with_text=True).where("n_removed > 0")
    changed = F.col("kept").isNotNull()
    joined = rows.join(cut.select(F.col("doc_id").alias("row_id"), "kept"), "row_id", "left")
    return joined.withColumns(
        {"text": F.when(changed, F.col("kept")).otherwise(F.col("text")), "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("n_chars"))}
    ).select(docs.columns)


@_carries_columns
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = with_row_ids(docs)
    leaks = decontamination.find_contamination(rows, _table(spark, tables_dir, "benchmark"), "row_id")
    return rows.join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096: one row per piece of a document."""
    return packing.pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_distinct),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next reads it."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
