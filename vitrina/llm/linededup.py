"""Remove lines that many documents share, such as menus, notices and footers.

The hashes of all lines are counted, and those found in more than one document go into an
index of shards.  A shard is a minimal perfect hash with three arrays: a fingerprint, the
number of documents and the largest document id per line.  Documents look their line hashes
up in these arrays; no table of lines is joined with another, and a line found once needs no
entry, since the fingerprint tells it apart.

Look-ups go to their shard in pieces of bounded size, cut by document, so that a line which
is everywhere spreads over as many tasks as its shard needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.perfecthash import PerfectHash
from vitrina.session import stored

# Lines per shard of the index, and look-ups per task; each is well under a megabyte.
SHARD_LINES = 10_000
PIECE_LINES = 20_000

_NO_ID = -(1 << 63)


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line without outer blanks and A-Z in lower case; None for short lines."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=12).digest()


def _distinct_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: id, line (64 bits of its hash), mark (32 more)."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_hash(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                if found:
                    hashes = np.frombuffer(b"".join(found), [("line", "<i8"), ("mark", "<i4")])
                    columns = [np.full(len(found), id_), hashes["line"].copy(), hashes["mark"].copy()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "line", "mark"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(_joined(lines), "id long, line long, mark int")


def _joined(produce, rows: int = 50_000):
    """The same rows in fewer, larger batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in produce(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, n = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def _index(shared: DataFrame) -> DataFrame:
    """One row per shard: the perfect hash of its lines and the arrays in its order."""

    def build(lines: pa.Table) -> pa.Table:
        keys, marks = lines["line"].to_numpy().view(np.uint64), lines["mark"].to_numpy().view(np.uint32)
        places = PerfectHash.build(keys, marks)
        order = np.argsort(places.find(keys, marks))
        arrays = {
            "shard": lines["shard"][:1],
            "sizes": [np.array(places.sizes, np.int64).tobytes()],
            "words": [places.words.tobytes()],
            "marks": [marks[order].tobytes()],
            "counts": [lines["documents"].to_numpy()[order].tobytes()],
            "last_ids": [lines["last_id"].to_numpy()[order].tobytes()],
        }
        return pa.table(arrays)

    schema = "shard long, sizes binary, words binary, marks binary, counts binary, last_ids binary"
    return shared.groupBy("shard").applyInArrow(build, schema)


def _lines_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines that each document loses: id and line."""
    counted = lines.groupBy("line", "mark").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last_id"))
    shared = stored(counted.where("documents > 1"), "shared-lines")
    n_shards = 1 + shared.count() // SHARD_LINES
    shard = F.pmod(F.col("line"), F.lit(n_shards)).alias("shard")
    # One row per shard, so this table is far smaller than the lines at any size.
    pieces = lines.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / PIECE_LINES).alias("pieces"))
    pieces = F.broadcast(pieces)

    asked = lines.select("*", shard).join(pieces, "shard")
    asked = asked.select("shard", F.pmod(F.xxhash64("id"), F.col("pieces")).alias("piece"), "id", "line", "mark")
    index = _index(shared.select("*", shard)).join(pieces.toDF("shard", "copies"), "shard")
    index = index.withColumn("piece", F.explode(F.expr("sequence(0L, copies - 1)"))).drop("copies")

    def look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
        ids, line = asked["id"].to_numpy(), asked["line"].to_numpy()
        drop = np.zeros(len(ids), bool)
        if index.num_rows and len(ids):
            row = index.to_pylist()[0]
            marks = asked["mark"].to_numpy().view(np.uint32)
            places = PerfectHash(np.frombuffer(row["sizes"], np.int64).tolist(), np.frombuffer(row["words"], np.uint64))
            at = places.find(line.view(np.uint64), marks)
            counts, last_ids = np.frombuffer(row["counts"], np.int64)[at], np.frombuffer(row["last_ids"], np.int64)[at]
            known = (at >= 0) & (np.frombuffer(row["marks"], np.uint32)[at] == marks)
            drop = known & (counts >= min_documents) & (last_ids != ids)
        return pa.table({"id": ids[drop], "line": line[drop]})

    key = ["shard", "piece"]
    return asked.groupBy(*key).cogroup(index.groupBy(*key)).applyInArrow(look_up, "id long, line long")


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    Lines are equal if they differ only in outer blanks and in the case of A-Z; those of under
    ``min_chars`` characters always stay.  The document with the largest id keeps its lines.
    Returns the id, ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined again.

    A null or empty text is one empty line.  Every row counts as a document; rows that share the
    largest id all keep the line, and a null id is smaller than any other.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    lines = stored(_distinct_lines(rows, min_chars), "line-hashes")
    dropped = _lines_to_drop(lines, min_documents).groupBy("id").agg(F.collect_set("line").alias("dropped"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist()):
                lines = text.as_py().split(b"\n")
                n_lines.append(len(lines))
                if gone:
                    gone = {line.to_bytes(8, "little", signed=True) for line in gone}
                    lines = [line for line in lines if (line_hash(line, min_chars) or b"")[:8] not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(b"\n".join(lines))
            columns = [batch.column(0), pa.array(n_lines), pa.array(n_dropped), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "kept"])

    whole = rows.join(dropped, "id", "left").select("doc_id", F.col("text").cast("binary"), "dropped")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = whole.mapInArrow(cut, f"doc_id {id_type}, n_lines long, n_dropped long, kept binary")
    return found.select(F.col("doc_id").alias(id_col), "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept"))
