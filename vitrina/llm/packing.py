"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest.  The histogram of
piece lengths, in classes of a few tokens, is a cutting-stock problem: a linear program over
patterns (how many pieces of each class share a sequence), whose columns are priced by a
knapsack dynamic program.  Rounded patterns give every class its places, and the pieces of
a class take them in rank order, so nothing but the histogram reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.llm.tokens import encoder, tokenizer_json
from vitrina.llm.wordarrays import texts_of
from vitrina.session import work_path

CLASSES = 256
_RANKED_TOGETHER = 50_000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(docs: DataFrame, tokenizer: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces: full sequences first, then the rest, with a checksum of their ids."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for texts in texts_of(batch.column(1)):
                ids, bounds = encode(texts)
                rows = []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    for at in range(a, b, length):
                        end = min(b, at + length)
                        rows.append((doc_ids[texts.first + i], at - a, end - at, zlib.crc32(ids[at:end]), b - a))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=_names(_PIECE))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, _PIECE)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room`` (unbounded knapsack)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        best[r] = best[r - 1]
        fitting = np.flatnonzero(sizes <= r)
        if len(fitting):
            gained = best[r - sizes[fitting]] + values[fitting]
            top = int(np.argmax(gained))
            if gained[top] > best[r] + 1e-12:
                best[r], last[r] = gained[top], fitting[top]
    counts, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            counts[last[r]] += 1
            r -= sizes[last[r]]
    return float(best[room]), counts


def packing_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) with how often each is used, giving every piece a place.

    ``demand`` has the number of pieces of each size.  The linear program starts from
    patterns of one size and ends when no pattern improves it; its solution is rounded down
    and the few pieces left over are placed largest first.
    """
    sizes = np.array(sorted(k for k, v in demand.items() if v), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[k] for k in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    for _ in range(50 * len(sizes)):
        uses = np.linalg.solve(basis, wanted)
        value, counts = best_pattern(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), room)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, counts.astype(float))
        ratio = np.full(len(sizes), np.inf)
        falling = change > 1e-9
        ratio[falling] = np.maximum(uses[falling], 0) / change[falling]
        basis[:, int(np.argmin(ratio))] = counts
    uses = np.floor(np.maximum(np.linalg.solve(basis, wanted), 0) + 1e-9).astype(np.int64)
    left = wanted.astype(np.int64) - basis.astype(np.int64) @ uses
    patterns = [(basis[:, j].astype(np.int64), int(n)) for j, n in enumerate(uses) if n]
    while (left > 0).any():
        space, counts = room, np.zeros(len(sizes), np.int64)
        for i in range(len(sizes) - 1, -1, -1):
            counts[i] = max(0, min(left[i], space // sizes[i]))
            space -= counts[i] * sizes[i]
        full = counts > 0
        times = int((left[full] // counts[full]).min())
        patterns.append((counts, times))
        left = left - times * counts
    return [({int(k): int(c) for k, c in zip(sizes, counts) if c}, n) for counts, n in patterns]


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per size, rows of (first rank, pieces per sequence, first sequence) in rank order."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    filled: dict[int, int] = {}
    first = 0
    for counts, times in patterns:
        for size, per_sequence in counts.items():
            found.setdefault(size, []).append((filled.get(size, 0), per_sequence, first))
            filled[size] = filled.get(size, 0) + per_sequence * times
        first += times
    return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every token of every document, with an end token each, into sequences of ``length``.

    ``length`` is a multiple of the number of length classes.  Returns a row per piece:
    doc_id, start (the document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id and offset.  A null or empty text is its end token alone; repeated rows are
    packed each; an empty table gives no rows.
    """
    spark, width = docs.sparkSession, length // CLASSES
    path = work_path(spark, "pieces")
    cut_pieces(docs, tokenizer, length, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path).withColumn("size", F.ceil(F.col("length") / width).cast("int"))
    demand = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    places = spark.sparkContext.broadcast(_places(packing_patterns(demand, CLASSES)))

    # Ranks within a size: counted in parts of bounded size, plus the sizes of the parts before.
    parts = sum(demand.values()) // _RANKED_TOGETHER + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    before = (
        dealt.groupBy("size", "part")
        .count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("size").orderBy("part")) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("size", "part").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(before, ["size", "part"])
    ranked = ranked.select(*_names(_PIECE), "size", (F.col("rank") + F.col("before")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column(5).to_numpy(), batch.column(6).to_numpy()
            sequence = np.zeros(len(size), np.int64)
            for own in np.unique(size):
                at = np.flatnonzero(size == own)
                first_rank, per_sequence, first = places.value[int(own)].T
                k = np.searchsorted(first_rank, rank[at], "right") - 1
                sequence[at] = first[k] + (rank[at] - first_rank[k]) // per_sequence[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)], names=[*_names(_PIECE), "sequence_id"])

    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return ranked.mapInArrow(placed, f"{_PIECE}, sequence_id long").withColumn(
        "offset", F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    )
