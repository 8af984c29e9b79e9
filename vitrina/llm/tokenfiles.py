"""Token-id files compressed by Re-Pair grammars.

Documents are encoded in id order, and the ids of each shard are compressed: the frequent
pairs of neighbouring ids are replaced by new symbols, round after round.  A shard keeps its
rules (each new symbol's pair), the number of ids that each symbol stands for, and where
each document begins, so one document can be decoded without its shard's other documents.
Pairs never span two documents.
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

FIRST_SYMBOL = 1 << 17
_SLOT_BITS = 19
_SHARD = "part int, before long, doc_ids array<long>, doc_symbols binary, doc_tokens binary, rules binary, expansions binary, symbols binary"


def _frequent_pairs(pairs: np.ndarray, whole: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs found at least ``min_count`` times, and at every place the number of its pair among them or -1.

    Only ``whole`` pairs count, those within a document.  Counts by hash slot rule out most
    pairs, as a slot holds no fewer than any of its pairs; the rest are sorted.
    """
    slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    likely = np.flatnonzero(whole & (np.bincount(slot, minlength=1 << _SLOT_BITS) >= min_count)[slot])
    kinds, kind, counts = np.unique(pairs[likely], return_inverse=True, return_counts=True)
    new = np.flatnonzero(counts >= min_count)
    number = np.full(len(kinds), -1)
    number[new] = np.arange(len(new))
    found = np.full(len(pairs), -1)
    found[likely] = number[kind]
    return kinds[new], found


def compress_ids(ids: np.ndarray, bounds: np.ndarray, min_count: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, their bounds by document, and the rules: the pair that each new symbol stands for.

    New symbols count from FIRST_SYMBOL.  A round replaces every pair that occurs at least
    ``min_count`` times; where two such pairs overlap, the one further left is replaced.
    Rounds end when no pair within a document is that frequent.
    """
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    last = np.zeros(len(ids), bool)
    last[bounds[1:] - 1] = True
    made = FIRST_SYMBOL
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        new, number = _frequent_pairs(pairs, ~last[:-1], min_count)
        if not len(new):
            break
        at = np.flatnonzero(number >= 0)
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run) % 2 == 0]
        rules.append(np.stack((new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)), axis=1).astype(np.uint32))
        symbols[at] = made + number[at]
        made += len(new)
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
    return symbols, np.concatenate(([0], np.flatnonzero(last) + 1)), np.concatenate(rules)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each new symbol stands for; rules only use ids and earlier rounds' symbols."""
    sizes = np.ones(len(rules), np.int64)
    while True:
        sides = [np.where(r >= FIRST_SYMBOL, sizes[np.maximum(r.astype(np.int64) - FIRST_SYMBOL, 0)], 1) for r in rules.T]
        if len(rules) == 0 or np.array_equal(sides[0] + sides[1], sizes):
            return sizes
        sizes = sides[0] + sides[1]


def expand_symbols(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids of a run of symbols."""
    while True:
        composed = symbols >= FIRST_SYMBOL
        if not composed.any():
            return symbols
        at = np.arange(len(symbols)) + np.cumsum(composed) - composed
        out = np.zeros(len(symbols) + int(composed.sum()), np.uint32)
        pair = rules[symbols[composed] - FIRST_SYMBOL]
        out[at[~composed]] = symbols[~composed]
        out[at[composed]], out[at[composed] + 1] = pair[:, 0], pair[:, 1]
        symbols = out


def _packed(values: np.ndarray, kind: type) -> bytes:
    raw = np.ascontiguousarray(values, kind).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), kind)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending id order, an end id after each, and write them as Parquet shards.

    A shard is a row with a few megabytes of text.  ``part`` and ``before`` (ids before it in
    its part) order the shards.  Null texts are empty; null ids come first and stay null;
    repeated ids follow each other; an empty table gives no shards.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(model.value).encode, 0
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                ids, bounds = encode(texts)
                symbols, at, rules = compress_ids(ids, bounds)
                own = pa.array([batch.column(0).slice(texts.first, len(texts)).to_pylist()], pa.list_(pa.int64()))
                columns = [
                    batch.column(2)[:1], pa.array([before], pa.int64()), own, [_packed(np.diff(at), np.int64)],
                    [_packed(np.diff(bounds), np.int64)], [_packed(rules, np.uint32)],
                    [_packed(expansion_lengths(rules), np.int64)], [_packed(symbols, np.uint32)],
                ]
                names = [field.split()[0] for field in _SHARD.split(", ")]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.binary()) for c in columns], names=names)
                before += len(ids)

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(shards, _SHARD)
        .write.parquet(path)
    )


def read_token_files(spark, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shards = spark.read.schema(_SHARD).parquet(path)

    def last_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [b + int(_unpacked(n, np.int64).sum()) for b, n in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends, pa.int64())], names=["part", "ids"])

    # One row per part, in id order.
    sizes = shards.select("part", "before", "doc_tokens").mapInArrow(last_end, "part int, ids long").groupBy("part").agg(F.max("ids").alias("ids"))
    offsets = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = _unpacked(row["rules"], np.uint32).reshape(-1, 2)
                ids = expand_symbols(_unpacked(row["symbols"], np.uint32), rules)
                sizes = _unpacked(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), ends - sizes + row["first"] + row["before"], sizes, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ["part", "before", "doc_ids", "doc_tokens", "rules", "symbols"]
    return shards.select(*columns).join(offsets, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(shard: dict, row: int, start: int = 0, length: int | None = None) -> np.ndarray:
    """Ids of one document of a shard, given as a dict of its columns: all, or ``length`` from ``start`` on.

    The expansion lengths tell which symbols hold the wanted ids; no others are expanded.
    """
    ends = np.cumsum(_unpacked(shard["doc_symbols"], np.int64))
    symbols = _unpacked(shard["symbols"], np.uint32)[ends[row - 1] if row else 0 : ends[row]]
    sizes = np.ones(len(symbols), np.int64)
    composed = symbols >= FIRST_SYMBOL
    sizes[composed] = _unpacked(shard["expansions"], np.int64)[symbols[composed] - FIRST_SYMBOL]
    upto = np.concatenate(([0], np.cumsum(sizes)))
    stop = upto[-1] if length is None else min(start + length, upto[-1])
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, end = np.searchsorted(upto, start, "right") - 1, np.searchsorted(upto, stop)
    return expand_symbols(symbols[first:end], _unpacked(shard["rules"], np.uint32).reshape(-1, 2))[start - upto[first] : stop - upto[first]]
