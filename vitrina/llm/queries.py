"""Jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``benchmark``.

Each function takes the session and the folder, applies one operator to the whole table and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (
    decontamination,
    filteraudit,
    fingerprints,
    jaccard,
    language,
    licenses,
    linededup,
    packing,
    pitmanyor,
    quality,
    repeats,
    search,
    tokenfiles,
)
from vitrina.llm.tokens import default_tokenizer
from vitrina.session import work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for evaluation, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def edit_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with half-replaced copies and neighbours."""
    return fingerprints.edit_sensitivity(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = _table(spark, tables_dir, "documents")
    counts = language.trigram_counts(docs.where(~_held_out(4, 2)))
    found = language.identify_languages(docs, counts)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether its best grade is more likely than not."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_grades(docs, quality.label_grades(_table(spark, tables_dir, "labels")), n_grades=3)
    return quality.score_grades(docs, model).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("keep")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: one row per document and item."""
    return decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 4096: one row per piece of a document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer("word_bpe_49k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files and read their index and checksums back."""
    path = work_path(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer("byte_bpe_50k.json"))
    return tokenfiles.read_token_files(spark, path)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return jaccard.similarity_components(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a fifth of them is held out of the training."""
    return pitmanyor.score_documents(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by shared words."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove at each step of every order, per source."""
    return filteraudit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the lines that three or more documents hold."""
    found = linededup.drop_shared_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
