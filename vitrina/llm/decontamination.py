"""Benchmark items that occur inside documents, by MinHash containment search.

Items are partitioned by size.  An item's signature holds the smallest hashes of its word
shingles, and its partition sets how many: enough that any document with the wanted share of
the item's shingles meets a known number of them, so no such document is missed.  The hash
of every document shingle is looked up among the signatures.  Documents that meet enough of
one are candidates, and only their texts are read again, to count the item's shingles that
really stand there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize, stored

# Signature rows that may be sent to every task (a hash, an id and a count each); more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def _normal(text: Column) -> Column:
    """Lower-case words of letters and digits, each between single blanks."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _words(normal: Column) -> Column:
    return F.split(F.btrim(normal), " ")


def _shingle_hash(words: Column, at: Column, length: int) -> Column:
    """Hash of the ``length`` words from ``at`` on; at the text's end, of those that are left."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(length)])


def item_signatures(items: DataFrame, item_col: str, text_col: str, k: int, containment: float) -> DataFrame:
    """Per item its distinct shingles, its signature and how many hashes of it a containing document meets.

    A shingle is ``k`` words, each between blanks.  Items of fewer words are one shingle of
    that ``length``; items without words are left out.
    """
    words = (
        items.select(F.col(item_col).alias("item_id"), _normal(F.col(text_col)).alias("normal"))
        .where("normal <> ' '")
        .withColumn("words", _words(F.col("normal")))
        .withColumn("length", F.least(F.size("words"), F.lit(k)))
    )
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    runs = F.transform(
        starts, lambda i: F.concat(F.lit(" "), F.array_join(F.slice("words", i + 1, F.col("length")), " "), F.lit(" "))
    )
    hashes = F.transform(starts, lambda i: _shingle_hash(F.col("words"), i, k))
    sets = words.select("item_id", "length", F.array_distinct(runs).alias("shingles"), F.array_distinct(hashes).alias("hashes"))
    # A partition's sizes lie between two quarter powers of two, and the larger sets the signature:
    # the shingles that may be missing, and half of those that may not.
    size = F.size("hashes")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size) * 4) / 4)
    drawn = F.least(size, F.floor(largest * (1 - containment / 2)) + 1).cast("int")
    missing = size - F.ceil(size * containment - 1e-9)
    return sets.select(
        "item_id", "length", "shingles",
        F.slice(F.array_sort("hashes"), F.lit(1), drawn).alias("signature"),
        (drawn - missing).alias("needed"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 5,
    containment: float = 0.75,
) -> DataFrame:
    """Pairs of a document and an item of which it contains enough: doc_id, item_id, containment.

    Containment is the share of the item's distinct ``k``-word shingles that stand in the
    document.  Words are compared in lower case and without marks.  Null and empty texts have
    no words and are in no pair, and an empty table gives no pairs.  Repeated rows give one
    pair; where texts share an id, the pair has the largest share of any of them.
    """
    found = materialize(item_signatures(items, item_col, item_text_col, k, containment))
    signatures = found.select("item_id", "needed", F.explode("signature").alias("hash"))
    if signatures.count() <= MAX_BROADCAST_ROWS:
        signatures = F.broadcast(signatures)
    lengths = sorted(r.length for r in found.select("length").distinct().collect())  # at most k values

    normal = docs.select(F.col(id_col).alias("doc_id"), _normal(F.col(text_col)).alias("normal")).where("normal <> ' '")
    words = normal.select("doc_id", _words(F.col("normal")).alias("words"))
    starts = words.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    hashes = [_shingle_hash(F.col("words"), F.col("at"), length) for length in lengths or [k]]
    candidates = (
        starts.select("doc_id", (hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))).alias("hash"))
        .join(signatures, "hash")
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.count_distinct("hash").alias("met"))
        .where("met >= needed")
        .select(F.col("doc_id").alias("found_in"), F.col("item_id").alias("found_item"))
        .distinct()
    )
    # Stored, so that their size is known before the join: few candidates go to the texts, not the texts to them.
    candidates = stored(candidates, "containment-candidates")
    present = F.size(F.filter("shingles", lambda s: F.contains(F.col("normal"), s)))
    return (
        candidates.join(normal, F.col("found_in").eqNullSafe(F.col("doc_id")))
        .join(found.select("item_id", "shingles"), F.col("found_item").eqNullSafe(F.col("item_id")))
        .select("doc_id", "item_id", (present / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= containment)
    )
