"""Corpus-wide totals over 64-bit keys, exchanged as columns instead of rows.

Texts are kept in blocks of a few megabytes, one row each, in the shared work folder.  To
learn something about keys that occur in many blocks, every block sends its sorted distinct
keys, cut into buckets by range, with a value each; the task of a bucket combines them and
sends an answer per key back to each block.  The blocks of a task are sent together, and their
answers come back together, so Spark moves a few large rows however many blocks and buckets
there are, and no task or driver holds more than a bucket.  All entries of a key meet in one
bucket, so a block should send few for a key that is everywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.wordarrays import Texts, texts_of
from vitrina.session import shuffles_removed, work_path

BLOCK_BYTES = 4_000_000
# Bytes of keys and values that a task gathers from its blocks before it sends them.
_SENT_TOGETHER = 24_000_000
_BLOCK = "block long, doc_ids binary, sizes binary, data binary"
_REPLIES = "sender long, bucket int, blocks binary, counts binary, answer binary"


def stored_by_block(rows: DataFrame, name: str) -> DataFrame:
    """Compute the rows once into a table in the shared work folder, bucketed by ``block``.

    Joins of such tables by block read them in place, so texts are never shuffled.
    """
    spark, table = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        rows.write.bucketBy(buckets, "block").option("path", work_path(spark, name)).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name goes; the files stay
    return found


def text_blocks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents in blocks; a null id counts as -1 and a null text as empty."""

    def columns(ids: np.ndarray, texts: Texts) -> list[bytes]:
        return [ids.tobytes(), np.diff(texts.bounds).tobytes(), packed(texts.data)]

    return stored_blocks(docs, id_col, text_col, block_bytes, columns, _BLOCK)


def stored_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int, columns: Callable[[np.ndarray, Texts], list], schema: str
) -> DataFrame:
    """What ``columns`` makes of the ids and texts of every block, in the columns of ``schema`` after ``block``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1), block_bytes):
                own = ids[texts.first : texts.first + len(texts)]
                yield _batch([pa.array([number], pa.int64()), *([x] for x in columns(own, texts))], schema)
                number += 1

    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(-1))
    return stored_by_block(docs.select(ids, F.col(text_col)).mapInArrow(blocks, schema), "text_blocks")


def texts_in(row: dict) -> tuple[np.ndarray, Texts]:
    """The ids and texts of a block's row."""
    bounds = np.concatenate(([0], np.cumsum(np.frombuffer(row["sizes"], np.int64))))
    return np.frombuffer(row["doc_ids"], np.int64), Texts(unpacked(row["data"], np.uint8), bounds, 0)


def packed(values: np.ndarray) -> bytes:
    """An array's compressed bytes.

    Numbers are laid out byte by byte, so that their leading bytes, which are often alike, stand together.
    """
    raw = np.ascontiguousarray(values)
    width = raw.itemsize if raw.itemsize <= 8 else 1
    planes = np.ascontiguousarray(raw.reshape(-1).view(np.uint8).reshape(-1, width).T)
    return bytes([width]) + planes.nbytes.to_bytes(7, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[1:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(data[0], -1).T).reshape(-1).view(kind)


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.binary()) for c in columns], names=names)


def _planes(keys: np.ndarray, key_bytes: int) -> bytes:
    """The top bytes of sorted keys, byte by byte, so that the leading ones compress well."""
    return packed(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].T)


def _keys(planes: bytes, key_bytes: int) -> np.ndarray:
    tops = unpacked(planes, np.uint8).reshape(key_bytes, -1)
    full = np.zeros((tops.shape[1], 8), np.uint8)
    full[:, :key_bytes] = tops.T
    return full.reshape(-1).view(">u8").astype(np.uint64)


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins in sorted keys, and their end."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))


Sent = tuple[np.ndarray, list[np.ndarray]]


def exchange(
    blocks: DataFrame,
    send: Callable[[dict], Sent],
    combine: Callable[[np.ndarray, np.ndarray, list[np.ndarray]], list[np.ndarray]],
    kinds: list[type],
    buckets: int,
    key_bytes: int = 6,
) -> DataFrame:
    """Answers for the keys of every block: a written table with ``block`` and ``answers``.

    ``send`` gives a block's sorted keys and, for each of ``kinds``, an array with a value
    per key.  Keys are told apart by their first ``key_bytes`` bytes.  ``combine`` gets a bucket's
    keys, sorted, the position where each distinct key begins, and the values in that order;
    it returns arrays with an answer per entry.  ``answered`` puts them together again.
    """
    sent = ", ".join(f"v{i} binary" for i in range(len(kinds)))
    schema = f"sender long, bucket int, blocks binary, counts binary, keys binary, {sent}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, values = send(row)
                held.append((row["block"], keys, [v.astype(k, copy=False) for v, k in zip(values, kinds)]))
                size += keys.nbytes + sum(v.nbytes for v in held[-1][2])
                if size > _SENT_TOGETHER:
                    yield pieces(held)
                    held, size = [], 0
        if held:
            yield pieces(held)

    def pieces(held: list[tuple]) -> pa.RecordBatch:
        """A row per bucket with the entries of all these blocks."""
        cuts = np.array([bucket_cuts(keys, buckets) for _, keys, _ in held])
        counts = np.diff(cuts).astype(np.int32)
        used = np.flatnonzero(counts.any(axis=0))

        def joined(arrays: list[np.ndarray], bucket: int) -> np.ndarray:
            return np.concatenate([a[c[bucket] : c[bucket + 1]] for a, c in zip(arrays, cuts)])

        columns = [pa.array(np.full(len(used), held[0][0])), pa.array(used.astype(np.int32))]
        columns += [[np.array([block for block, _, _ in held], np.int64).tobytes()] * len(used), [counts[:, b].tobytes() for b in used]]
        columns.append([_planes(joined([keys for _, keys, _ in held], b), key_bytes) for b in used])
        columns += [[packed(joined([values[i] for _, _, values in held], b)) for b in used] for i in range(len(kinds))]
        return _batch(columns, schema)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and waiting[0]["bucket"] != row["bucket"]:
                    yield answers(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield answers(waiting)

    def answers(rows: list[dict]) -> pa.RecordBatch:
        parts = [_keys(row["keys"], key_bytes) for row in rows]
        keys = np.concatenate(parts)
        values = [np.concatenate([unpacked(row[f"v{i}"], k) for row in rows]) for i, k in enumerate(kinds)]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begins = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
        found = []
        for answer in combine(keys, begins, [v[order] for v in values]):
            back = np.empty_like(answer)
            back[order] = answer
            found.append(np.split(back, np.cumsum([len(p) for p in parts])[:-1]))
        columns = [pa.array([r["sender"] for r in rows]), pa.array([r["bucket"] for r in rows], pa.int32())]
        columns += [[r["blocks"] for r in rows], [r["counts"] for r in rows], [_reply(own) for own in zip(*found)]]
        return _batch(columns, _REPLIES)

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The answers of every block that was sent together, in the order of its keys."""
        for batch in batches:
            for i in range(batch.num_rows):
                replies = batch.slice(i, 1).to_pylist()[0]["replies"]
                blocks = np.frombuffer(replies[0]["blocks"], np.int64)
                counts = np.array([np.frombuffer(r["counts"], np.int32) for r in replies])
                ends = np.cumsum(counts).reshape(counts.shape)
                found = [np.concatenate(x) for x in zip(*(_items(r["answer"], n) for r, n in zip(replies, counts.sum(axis=1).tolist())))]
                for n, block in enumerate(blocks.tolist()):
                    spans = [*zip((ends[:, n] - counts[:, n]).tolist(), ends[:, n].tolist())]
                    own = [np.concatenate([items[a:b] for a, b in spans]) for items in found]
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([[_reply(own)]], pa.list_(pa.binary()))], names=["block", "answers"])

    replies = (
        blocks.mapInArrow(cut, schema)
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "sender")
        .mapInArrow(total, _REPLIES)
        .groupBy("sender")
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "blocks", "counts", "answer"))).alias("replies"))
    )
    return stored_by_block(replies.mapInArrow(by_block, "block long, answers array<binary>"), "answers")


def _reply(arrays: list[np.ndarray]) -> bytes:
    return b"".join(len(p := packed(a)).to_bytes(8, "little") + p for a in arrays)


def _items(reply: bytes, n: int) -> list[np.ndarray]:
    """The arrays of a reply about ``n`` keys, whatever the kinds of their items."""
    found, at = [], 0
    while at < len(reply):
        size = int.from_bytes(reply[at : at + 8], "little")
        raw = unpacked(reply[at + 8 : at + 8 + size], np.uint8)
        found.append(raw.view(f"V{len(raw) // n}"))
        at += 8 + size
    return found


def answered(answers: list[bytes] | None, kinds: list[type]) -> list[np.ndarray]:
    """Per kind of answer, an array in the order of the keys that the block sent."""
    found: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for reply in answers or []:
        at = 0
        for own, kind in zip(found, kinds):
            size = int.from_bytes(reply[at : at + 8], "little")
            own.append(unpacked(reply[at + 8 : at + 8 + size], kind))
            at += 8 + size
    return [np.concatenate(own) for own in found]


def text_bytes(blocks: DataFrame) -> int:
    """Bytes of the blocks' compressed texts, from which the number of buckets follows."""
    return blocks.agg(F.sum(F.length("data"))).first()[0] or 0
