"""Corpus-wide sums of fixed-size count vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PART = 1 << 16
_SCHEMA = "name string, part int, counts binary"


def sum_vectors(
    docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Sum, over all partitions, the integer vectors that ``count`` returns by name.

    Every task sends one sum per vector, and the parts of a vector are added by different
    tasks.  The result comes to the driver, so names and vector lengths must be bounded by
    parameters and not by the data.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, vector in count(batches).items():
            for at in range(0, len(vector), _PART):
                yield _row(name, at // _PART, vector[at : at + _PART])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key, counts = (row["name"], row["part"]), _unpacked(row["counts"])
                sums[key] = sums[key] + counts if key in sums else counts
        for (name, part), counts in sums.items():
            yield _row(name, part, counts)

    parts = docs.mapInArrow(partial, _SCHEMA).repartition("name", "part").mapInArrow(total, _SCHEMA).collect()
    vectors: dict[str, list[np.ndarray]] = {}
    for row in sorted(parts, key=lambda r: (r["name"], r["part"])):
        vectors.setdefault(row["name"], []).append(_unpacked(row["counts"]))
    return {name: np.concatenate(own) for name, own in vectors.items()}


def _row(name: str, part: int, counts: np.ndarray) -> pa.RecordBatch:
    raw = np.ascontiguousarray(counts, np.int64)
    packed = len(raw).to_bytes(4, "little") + pa.compress(raw.tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_pydict({"name": [name], "part": pa.array([part], pa.int32()), "counts": [packed]})


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:4], "little")
    return np.frombuffer(pa.decompress(packed[4:], 8 * size, "zstd", asbytes=True), np.int64)
