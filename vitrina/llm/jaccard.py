"""Exact Jaccard join of documents on word shingles, by groups with token unions.

1. Shingles that only one document has cannot be shared.  Document frequencies, exchanged
   by blocks, leave only documents of which enough shingles occur elsewhere.
2. Documents with equal sets are one.  The rest meet on their rarest shingles: two similar
   documents share one among them.  Each is compared with one leader.  Documents linked so
   far, and those near them, are partitioned into groups of bounded size.
3. Each group keeps the union of its members' shingles, with the members that have each.  A
   document that shares a rare shingle with a group is counted against that union, and only
   groups that could hold a similar document are opened.

Linked documents do not ask each other's groups, and a group is compared as a whole, so pairs
of documents are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.blocks import answered, exchange, packed, text_blocks, text_bytes, texts_in, unpacked
from vitrina.llm.components import connected_components
from vitrina.llm.wordarrays import mix, shingle_sets, words_of
from vitrina.session import materialize, work_path

_BUCKET_BYTES = 3_000_000
_GROUP_SHINGLES = 100_000
_ASKED_TOGETHER = 5_000
_SET = "doc_id long, n_shingles long, same string, shingles binary, rare array<long>"


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a similar document must share with one of ``size`` shingles."""
    return (size * percent + 99) // 100


def shared_sets(docs: DataFrame, id_col: str, text_col: str, k: int, percent: int) -> DataFrame:
    """Every document's number of shingles and, if enough of them occur elsewhere, the set itself.

    ``same`` is equal for equal sets.  ``rare`` has the shingles, rarest first, among which
    any similar document shares one; ``same``, ``shingles`` and ``rare`` are null for
    documents that cannot have a similar one.
    """
    blocks = text_blocks(docs, id_col, text_col)

    def sets_of(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, texts = texts_in(row)
        return ids, shingle_sets(words_of(texts.lowered()), k)

    def send(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets_of(row)[1]]), return_counts=True)
        return keys, [np.minimum(documents, 255)]

    def combine(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        totals = np.minimum(np.add.reduceat(values[0].astype(np.int64), begins), 255).astype(np.uint8)
        return [np.repeat(totals, np.diff(np.append(begins, len(keys))))]

    counted = exchange(blocks, send, combine, [np.uint8], text_bytes(blocks) // _BUCKET_BYTES + 1)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, sets = sets_of(row)
                keys, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
                documents = answered(row["answers"], [np.uint8])[0][at]
                rows, end = [], 0
                for doc_id, own in zip(ids.tolist(), sets):
                    found, end = documents[end : end + len(own)], end + len(own)
                    if len(own) and (found > 1).sum() >= _needed(len(own), percent):
                        order = np.lexsort((own, found))[: len(own) - _needed(len(own), percent) + 1]
                        rare = own[order[found[order] > 1]].view(np.int64)
                        same = f"{len(own)} {np.add.reduce(mix(own)):x} {np.bitwise_xor.reduce(mix(own + np.uint64(1))):x}"
                        rows.append((doc_id, len(own), same, packed(own), rare))
                    else:
                        rows.append((doc_id, len(own), None, None, None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64())]
                names = [field.split()[0] for field in _SET.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    path = work_path(docs.sparkSession, "shingle-sets")
    blocks.join(counted, "block", "left").mapInArrow(kept, _SET).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose shingle sets are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = unpacked(one.as_py(), np.uint64), unpacked(other.as_py(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(other, "b").join(own, "a").select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def leader_pairs(rare: DataFrame) -> DataFrame:
    """For every document ``a``, the leader ``b`` with which it shares most rare shingles."""
    leaders = rare.groupBy("shingle").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    led = rare.join(leaders, "shingle").where("doc_id <> leader").groupBy("doc_id", "leader").count()
    pairs = led.groupBy("doc_id").agg(F.max(F.struct("count", -F.col("leader"))).alias("best"))
    return pairs.select(F.col("doc_id").alias("a"), (-F.col("best.col2")).alias("b"))


def token_groups(sets: DataFrame, pairs: DataFrame, linked: DataFrame) -> DataFrame:
    """Every document's ``component`` so far, with its number of documents, and its ``group``.

    A document without links goes to its leader's component, whose documents are dealt to
    groups of about ``_GROUP_SHINGLES`` shingles.
    """
    near = pairs.join(linked, F.col("b") == F.col("node"), "left").select(
        F.col("a").alias("doc_id"), F.coalesce("component", "b").alias("near")
    )
    placed = (
        sets.select("doc_id", "n_shingles")
        .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(near, "doc_id", "left")
        .withColumn("family", F.coalesce("component", "near", "doc_id"))
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    parts = placed.groupBy("family").agg(F.ceil(F.sum("n_shingles") / _GROUP_SHINGLES).alias("parts"))
    group = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "parts"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("documents"))
    return placed.join(parts, "family").join(sizes, "component").select(
        "doc_id", "n_shingles", "component", "documents", group.alias("group")
    )


def _compare_with_groups(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links from rows sorted by group and slice, a group's members before the documents that ask it."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, matrix = None, [], None
        for batch in batches:
            links = []
            for i in range(batch.num_rows):
                group, part, asks, doc_id, component, shingles = (c[i].as_py() for c in batch.columns)
                if (group, part) != current:
                    current, members, matrix = (group, part), [], None
                own = unpacked(shingles, np.uint64)
                if not asks:
                    members.append((doc_id, component, own))
                    continue
                matrix = matrix or TokenGroup(members)
                links += [(doc_id, other) for other in matrix.similar(own, component, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in links], pa.int64()) for c in range(2)], names=["a", "b"])

    return compared


class TokenGroup:
    """The union of a group's shingles, each with the members that have it."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.doc_ids, self.components = (np.array([m[c] for m in members], np.int64) for c in range(2))
        self.sizes = np.array([len(m[2]) for m in members])
        tokens = np.concatenate([m[2] for m in members])
        order = np.argsort(tokens, kind="stable")
        self.members = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, begins = np.unique(tokens[order], return_index=True)
        self.bounds = np.append(begins, len(tokens))

    def similar(self, shingles: np.ndarray, component: int, percent: int) -> list[int]:
        """One similar member of each component other than the given one."""
        at = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        at = at[self.union[at] == shingles]
        if len(at) < _needed(len(shingles), percent):
            return []
        begins, counts = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        entries = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.members[entries], minlength=len(self.sizes))
        alike = (100 * common >= percent * (self.sizes + len(shingles) - common)) & (self.components != component)
        return self.doc_ids[alike][np.unique(self.components[alike], return_index=True)[1]].tolist()


def link_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents of distinct sets, each with ``rare``."""
    rare = materialize(sets.select("doc_id", F.explode("rare").alias("shingle")))
    pairs = materialize(leader_pairs(rare))
    links = materialize(similar_pairs(pairs, sets, percent))
    members = materialize(token_groups(sets, pairs, connected_components(links)))

    # A document asks the groups that share a rare shingle with it through a larger component,
    # so of two components only one asks.
    rank = F.struct("documents", "component")
    held = rare.join(members, "doc_id")
    holding = held.groupBy("shingle", F.col("group").alias("asked")).agg(
        F.max(rank).alias("top"), F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )
    asked = materialize(
        held.join(holding, "shingle")
        .where(rank < F.col("top"))
        .where((F.col("n_shingles") * percent <= F.col("largest") * 100) & (F.col("smallest") * percent <= F.col("n_shingles") * 100))
        .select("doc_id", "component", F.col("asked").alias("group"))
        .distinct()
    )

    # A group that many documents ask is opened once for each slice of them.
    slices = asked.groupBy("group").agg(F.ceil(F.count("*") / _ASKED_TOGETHER).alias("slices"))
    asking = asked.join(slices, "group").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    opened = members.join(asking.select("group", "slice").distinct(), "group")
    columns = ["group", "slice", "asks", "doc_id", "component"]
    rows = opened.withColumn("asks", F.lit(False)).select(columns).unionByName(asking.withColumn("asks", F.lit(True)).select(columns))
    found = (
        rows.join(sets.select("doc_id", "shingles"), "doc_id")
        .select(*columns, "shingles")
        .repartition("group", "slice")
        .sortWithinPartitions("group", "slice", "asks")
        .mapInArrow(_compare_with_groups(percent), "a long, b long")
    )
    return links.unionByName(found)


def similarity_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    A text's set has its distinct runs of ``k`` lower-cased blank-separated words, or its
    whole word sequence if that is shorter; two documents link if their sets' intersection
    is at least ``percent`` per cent of the union.  Returns doc_id, n_shingles and
    component_id, the smallest id reachable by links.  Null texts and texts without words
    have no shingle and link with nothing; repeated rows give repeated results.
    """
    sets = shared_sets(docs, id_col, text_col, k, percent)
    kept = sets.where("same is not null")
    first = materialize(kept.groupBy("same").agg(F.min("doc_id").alias("first")))
    distinct = kept.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    linked = connected_components(link_groups(distinct, percent))
    classes = first.join(linked, first["first"] == linked["node"], "left").select(
        "same", F.coalesce("component", "first").alias("component_id")
    )
    return sets.select("doc_id", "n_shingles", "same").join(classes, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
