"""I-Match fingerprints over an inverse-document-frequency band and randomised lexicons.

A document's terms are the distinct letter words whose inverse document frequency lies in
a band.  The lexicon is split at random into subsets, and a document has one hash per
subset: the hash of its sorted terms that fall into it.  Subsets come in levels, each
keeping a quarter of the terms of the level before, so that a long document too has levels
where an edit leaves most subsets as they were.

Document frequencies are counted over all documents in a table of fixed size: a term shares
its counter with few others, which can only make a rare term look slightly less rare.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.llm.counting import sum_vectors
from vitrina.llm.wordarrays import LETTERS_AND_DIGITS, mix, texts_of, words_of
from vitrina.session import work_path

COUNTERS = 1 << 20
SUBSETS = 16
LEVELS = 6
# A level tells two documents apart if at least this many of its subsets hold terms.
OCCUPIED = 8


def _distinct_terms(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in texts_of(column):
        words = words_of(texts.lowered(), LETTERS_AND_DIGITS)
        for a, b in zip(words.of[:-1], words.of[1:]):
            found = np.sort(words.hash[a:b])
            yield found[np.concatenate((found[:1] == found[:1], found[1:] != found[:-1]))]


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """How many documents hold the terms of each counter, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        terms, rows = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            found = [x & np.uint64(COUNTERS - 1) for x in _distinct_terms(batch.column(0))]
            if found:
                terms += np.bincount(np.concatenate(found).astype(np.int64), minlength=COUNTERS)
        return {"terms": terms, "rows": np.array([rows])}

    sums = sum_vectors(docs.select(text_col), count)
    return sums.get("terms", np.zeros(COUNTERS, np.int64)), int(sums.get("rows", [0])[0])


def in_band(frequencies: np.ndarray, rows: int, min_idf: float, max_idf: float) -> np.ndarray:
    """Which counters have an inverse document frequency, ln(rows / frequency), in the band."""
    idf = np.log(max(rows, 1) / np.maximum(frequencies, 1))
    return (idf >= min_idf) & (idf <= max_idf)


def fingerprints(column: pa.Array, band: np.ndarray) -> list[np.ndarray]:
    """Per text, a 16-bit hash for each level and subset; 0 where no term falls into it.

    A text without terms in the band uses all its terms; one without words has only zeros.
    """
    out = []
    for terms in _distinct_terms(column):
        kept = terms[band[(terms & np.uint64(COUNTERS - 1)).astype(np.int64)]]
        kept = kept if len(kept) else terms
        drawn = mix(kept)
        hashes = np.zeros((LEVELS, SUBSETS), np.uint16)
        for level in range(LEVELS):
            subset = (drawn & np.uint64(SUBSETS - 1)).astype(np.int64)
            order = np.argsort(subset, kind="stable")
            used, begins = np.unique(subset[order], return_index=True)
            if not len(used):
                break
            sums = mix(np.add.reduceat(mix(kept[order] + np.uint64(level)), begins))
            hashes[level, used] = np.maximum(sums >> np.uint64(48), 1)
            deeper = (drawn >> np.uint64(8 + 2 * level)) & np.uint64(3) == 0
            kept, drawn = kept[deeper], drawn[deeper]
        out.append(hashes)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal subset hashes, at the finest level that has enough occupied subsets."""
    if np.array_equal(a, b):
        return 1.0
    used = (a > 0) | (b > 0)
    enough = np.flatnonzero(used.sum(axis=1) >= OCCUPIED)
    level = enough[-1] if len(enough) else 0
    return float(((a[level] == b[level]) & used[level]).sum() / max(1, used[level].sum()))


def text_of(hashes: np.ndarray) -> str:
    """The fingerprint as a string of four hexadecimal digits per subset."""
    return hashes.astype(">u2").tobytes().hex()


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_sensitivity(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_idf: float = 3.0, max_idf: float = math.inf
) -> DataFrame:
    """Fingerprint every document and a half-replaced copy of it, and compare the two.

    The copy's last half (rounded down, in characters) is replaced by as many first
    characters of the next document in id order, the first document following the last.
    Null texts are empty; equal ids follow each other in text order.  Returns doc_id,
    n_chars, the copy's SHA-256, both fingerprints, and how alike the fingerprint is to
    the copy's and to the next document's (0 to 1).  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequencies, rows = document_frequencies(texts.select("text"))
    band = spark.sparkContext.broadcast(in_band(frequencies, rows, min_idf, max_idf))

    def compared(ids: list, own: list[str], after: list[str]) -> dict:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(own, after)]
        prints = fingerprints(pa.array([*own, after[-1]], pa.string()), band.value)
        changed = fingerprints(pa.array(edited, pa.string()), band.value)
        return {
            "doc_id": pa.array(ids, pa.int64()),
            "n_chars": pa.array([len(x) for x in own], pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": [text_of(x) for x in prints[:-1]],
            "edited_fingerprint": [text_of(x) for x in changed],
            "near_edited": [likeness(a, b) for a, b in zip(prints, changed)],
            "near_next": [likeness(a, b) for a, b in zip(prints, prints[1:])],
        }

    names = [f.split()[0] for f in _RESULT.split(", ")]

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare neighbours; the partition's first and last text go out for the joins between partitions."""
        last, part = None, None
        for batch in batches:
            ids, own = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if not ids:
                continue
            if last is None:
                part = batch.column(2)[0].as_py()
                yield _ends("first", part, ids[0], own[0])
            else:
                ids, own = [last[0], *ids], [last[1], *own]
            last = (ids.pop(), own[-1])
            if ids:
                found = compared(ids, own[:-1], own[1:])
                blank = {"end": pa.nulls(len(ids), pa.string()), "part": pa.nulls(len(ids), pa.int32()), "text": pa.nulls(len(ids), pa.string())}
                yield pa.RecordBatch.from_pydict(found | blank)
        if last:
            yield _ends("last", part, *last)

    def _ends(end: str, part: int, doc_id: int, text: str) -> pa.RecordBatch:
        kinds = {"n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
        empty = {k: pa.nulls(1, kinds.get(k, pa.string())) for k in names}
        return pa.RecordBatch.from_pydict(
            empty | {"doc_id": pa.array([doc_id], pa.int64()), "end": [end], "part": pa.array([part], pa.int32()), "text": [text]}
        )

    path = work_path(spark, "fingerprints")
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(along, f"{_RESULT}, end string, part int, text string")
        .write.parquet(path)
    )
    found = spark.read.parquet(path)
    # One row per partition: each partition's last document meets the next partition's first.
    parts = found.where("end = 'first'").select("part")
    following = parts.select(
        "part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next")
    )
    firsts = found.where("end = 'first'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    lasts = found.where("end = 'last'").select("part", "doc_id", "text")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, own, after in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pydict(compared([doc_id], [own], [after]))

    between = lasts.join(following, "part").join(firsts, "next").select("doc_id", "text", "after")
    return found.where("end is null").select(*names).unionByName(between.mapInArrow(joined, _RESULT))
