"""Removal of long strings that occur earlier in the corpus, by suffix arrays.

A string of ``length`` bytes repeats exactly where an equal one starts earlier.  Every
window of that length has an anchor, the smallest hash among its 32-byte substrings, so
equal windows have equal anchors at the same place.  Anchors that occur once rule out most
of the text.  A window reaches at least half of its other bytes beyond one side of its anchor,
so where neither side of an anchor occurs again, no window does.  The surroundings that are
left meet by anchor, and a suffix array over them finds the equal windows.  An anchor that
stands in very many surroundings, like a line that every page repeats, would bring them all to
one task; its windows meet one by one instead.

The suffixes are sorted in two stages: those smaller than their successor directly, and the
others by scanning the buckets of first bytes in order, each suffix placing the one before
it.  Neighbours whose common prefix is long enough are copies of one window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.blocks import answered, exchange, packed, stored_by_block, text_blocks, text_bytes, texts_in, unpacked
from vitrina.llm.wordarrays import Texts, hash_spans, mix

_GRAM = 32
_BUCKET_BYTES = 2_000_000
# Anchors take several numbers per byte of text, so blocks are smaller than elsewhere.
_BLOCK_BYTES = 3_000_000
# Bytes whose windows are hashed together: few enough that their numbers stay in the processor's cache.
_HASHED_TOGETHER = 1 << 16
# Bytes of surroundings in one suffix array; an anchor with more of them is crowded.
_SORTED_TOGETHER = 1_000_000
_FOUND = "block long, original binary, anchor binary, first binary, end binary, gram binary, kind binary"
_SIDES = f"{_FOUND}, left binary, right binary"
_KINDS = {"original": bool, "anchor": np.uint64, "first": np.int64, "end": np.int64, "gram": np.int64, "kind": np.uint64}
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every anchor, the first window and the end of the windows that share it, and its place.

    Windows are numbered by their first byte; texts shorter than ``length`` have none.
    """
    begins = np.zeros(len(texts.data) + 1, np.int8)
    fits = np.diff(texts.bounds) >= length
    np.add.at(begins, texts.bounds[:-1][fits], 1)
    np.add.at(begins, texts.bounds[1:][fits] - length + 1, -1)
    begins = np.cumsum(begins, dtype=np.int8)
    data = np.ascontiguousarray(texts.data)
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for at in range(0, len(data), _HASHED_TOGETHER):
        windows = np.flatnonzero(begins[at : at + _HASHED_TOGETHER])
        if len(windows):
            smallest, *places = _anchors_of(data[at : at + _HASHED_TOGETHER + length - 1], windows, length)
            found.append((smallest, *(place + at for place in places)))
    smallest, first, end, gram = (np.concatenate(x) for x in zip(*found))
    # Windows on both sides of a cut may share their anchor.
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (first[1:] != end[:-1])
    # The smallest of many hashes are all small; mixed again they spread over the whole range.
    return mix(smallest[new] | np.uint64(127)) | np.uint64(1), first[new], end[np.append(new[1:], True)[: len(new)]], gram[new]


def _anchors_of(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest hash, first window, end and anchor's place of every run of windows that share an anchor."""
    eights = np.array(np.ndarray((len(data) - 7,), np.uint64, data, 0, (1,)))
    count = len(data) - _GRAM + 1
    low = eights[:count] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(1, 4):
        low = (low ^ (low >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + eights[8 * i : 8 * i + count]
    # The lowest bits count how far right the smallest hash lies; of equal ones the first wins.
    low = mix(low) & ~np.uint64(127)
    span, width = length - _GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:] + np.uint64(width))
        width *= 2
    if width < span:
        rest = span - width
        low = np.minimum(low[: len(low) - rest], low[rest:] + np.uint64(rest))
    smallest = low[windows]
    at = windows + (smallest & np.uint64(127)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(windows) > 1))))
    end = windows[np.append(first[1:], len(windows)) - 1] + 1
    return smallest[first], windows[first], end, at[first]


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The wanted suffixes of ``text`` in the order of their first ``length`` bytes.

    ``wanted`` is ascending, and every wanted suffix has ``length`` bytes.
    """
    strings = np.ndarray((len(text) - length + 1,), f"S{length}", text, 0, (1,))
    inside = np.zeros(len(text) + 1, bool)
    inside[wanted] = True
    # A suffix is larger than its successor if the next different byte is smaller.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, wanted)]
    larger = text[np.minimum(following + 1, len(text) - 1)] < text[wanted]
    induced = np.zeros(len(text) + 1, bool)
    induced[wanted[larger & inside[wanted + 1]]] = True
    level = wanted[text[wanted] == text[np.minimum(wanted + 1, len(text) - 1)]]
    while len(unplaced := level[induced[level] & ~induced[level + 1]]):
        induced[unplaced] = False  # would be placed while its own bucket is being filled

    direct = wanted[~induced[wanted]]
    direct = direct[np.argsort(strings[direct], kind="stable")]
    cuts = np.searchsorted(text[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        wave = np.concatenate([np.zeros(0, np.int64), *placed[byte]])
        own = []
        while len(wave):
            own.append(wave)
            wave = wave[induced[wave - 1] & (text[wave - 1] == byte) & (wave > 0)] - 1
        # Directly sorted ones with this first byte that are not smaller than their successor
        # stand among the induced ones; they are merged by their strings.
        bucket = _merged(np.concatenate([np.zeros(0, np.int64), *own]), direct[cuts[byte] : cuts[byte + 1]], strings)
        order.append(bucket)
        before = bucket[(bucket > 0) & induced[bucket - 1]] - 1
        before = before[text[before] > byte]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            heads = np.flatnonzero(np.diff(text[before].astype(np.int16), prepend=-1))
            for part in np.split(before, heads[1:]):
                placed[text[part[0]]].append(part)
    return np.concatenate(order)


def _merged(induced: np.ndarray, direct: np.ndarray, strings: np.ndarray) -> np.ndarray:
    if not len(induced) or not len(direct):
        return induced if len(induced) else direct
    if strings[induced[-1]] <= strings[direct[0]]:
        return np.concatenate((induced, direct))
    return np.insert(induced, np.searchsorted(strings[induced], strings[direct]), direct)


def first_windows(
    keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray], length: int, width: int
) -> list[np.ndarray]:
    """For every surrounding of an anchor, which of its windows are the first of their kind.

    ``values`` are the document id, the place in it, the size and the bytes of each
    surrounding.  The answer has two 64-bit masks.
    """
    masks = [np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)]
    ends = np.append(begins[1:], len(keys))
    group = 0
    while group < len(begins):
        upto = max(group + 1, int(np.searchsorted(ends, begins[group] + _SORTED_TOGETHER // width, "right")))
        part = slice(begins[group], ends[upto - 1])
        _mark_first(keys[part], [v[part] for v in values], length, width, [m[part] for m in masks])
        group = upto
    return masks


def _mark_first(keys: np.ndarray, values: list[np.ndarray], length: int, width: int, masks: list[np.ndarray]) -> None:
    doc_ids, places, sizes, surroundings = values
    raw = surroundings.view(np.uint8).reshape(-1, width)
    begin = np.arange(len(raw)) * width
    kind = hash_spans(raw.reshape(-1), begin, begin + sizes) ^ mix(keys)
    order = np.lexsort((places, doc_ids, kind))
    distinct = np.sort(order[np.concatenate(([True], kind[order[1:]] != kind[order[:-1]]))])

    sizes = sizes[distinct].astype(np.int64)
    text = raw[distinct][np.arange(width) < sizes[:, None]]
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(distinct)), windows)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    wanted = (np.cumsum(sizes) - sizes)[of] + offset
    number = np.zeros(len(text), np.int64)
    number[wanted] = np.arange(len(wanted))

    ordered = suffix_order(text, wanted, length)
    strings = np.ndarray((len(text) - length + 1,), f"V{length}", text, 0, (1,))[ordered]
    common = strings[1:] == strings[:-1]  # a common prefix of the full length
    copies = np.cumsum(np.concatenate(([False], ~common)))
    at = number[ordered]
    source = distinct[of[at]]
    order = np.lexsort((places[source] + offset[at], doc_ids[source], copies))
    first = at[order[np.concatenate(([True], copies[order[1:]] != copies[order[:-1]]))]]
    for half, mask in enumerate(masks):
        own = first[offset[first] // 64 == half]
        np.bitwise_or.at(mask, distinct[of[own]], np.uint64(1) << (offset[own] % 64).astype(np.uint64))


def window_order(
    data: np.ndarray, start: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every window, the order that puts equal ones together and the earliest first, and which begin a kind."""
    middle = start + length // 2
    key = hash_spans(data, start, start + length)
    check = mix(hash_spans(data, start, middle)) + hash_spans(data, middle, start + length)
    order = np.lexsort((start, doc_ids, check, key))
    return key, check, order, _changes(key[order], check[order])


def first_of_equal(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    """1 for the earliest of the windows with equal hashes; ``values`` are document id, place and second hash."""
    doc_ids, places, check = values
    order = np.lexsort((places, doc_ids, check, keys))
    first = np.zeros(len(keys), np.uint8)
    first[order[_changes(keys[order], check[order])]] = 1
    return [first]


def _changes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a pair of values differs from the pair before it."""
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return new


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``end``."""
    sizes = end - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def side_hashes(texts: Texts, first: np.ndarray, gram: np.ndarray, half: int) -> list[np.ndarray]:
    """Hashes of every anchor with ``half`` bytes before and after it; 0 where the text ends before."""
    of = np.searchsorted(texts.bounds, first, "right") - 1
    sides = []
    for before, after in ((half, 0), (0, half)):
        start, end = gram - before, gram + _GRAM + after
        inside = (start >= texts.bounds[of]) & (end <= texts.bounds[of + 1])
        found = np.zeros(len(gram), np.uint64)
        found[inside] = hash_spans(texts.data, start[inside], end[inside]) | np.uint64(1)
        sides.append(found ^ np.uint64(after > 0) * (found > 0) * np.uint64(2))
    return sides


def _side_keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of both sides, and the distinct ones with their counts."""
    left, right = (unpacked(row[side], np.uint64) for side in ("left", "right"))
    keys, counts = np.unique(np.concatenate((left[left > 0], right[right > 0])), return_counts=True)
    return left, right, keys, counts


def _packed_row(block: int, arrays: list[np.ndarray], schema: str) -> pa.RecordBatch:
    columns = [pa.array([block]), *(pa.array([packed(a)], pa.binary()) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in schema.split(", ")])


def repeated_anchors(blocks: DataFrame, hashed: DataFrame, parts, length: int, buckets: int) -> DataFrame:
    """Per block, the anchors that may have a repeated window, with those windows; and which texts are originals."""
    extra = length - _GRAM
    half = (extra + 1) // 2

    def with_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, texts, whole, anchor, first, end, gram, keys = parts(row)
                again, least = answered(row["answers"], [np.uint8, np.int64])
                original = least[np.searchsorted(keys, whole)] == ids
                kept = (again[np.searchsorted(keys, anchor)] == 1) & original[np.searchsorted(texts.bounds, first, "right") - 1]
                anchor, first, end, gram = (x[kept] for x in (anchor, first, end, gram))
                kind = hash_spans(texts.data, first, end + length - 1)
                yield _packed_row(row["block"], [original, anchor, first, end, gram, kind, *side_hashes(texts, first, gram, half)], _SIDES)

    def send_sides(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        _, _, keys, counts = _side_keys(row)
        return keys, [np.minimum(counts, 2)]

    def count_sides(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        again = np.add.reduceat(values[0].astype(np.int64), begins) > 1
        return [np.repeat(again, np.diff(np.append(begins, len(keys)))).astype(np.uint8)]

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right, keys, _ = _side_keys(row)
                again = np.append(answered(row["answers"], [np.uint8])[0], 0) == 1
                before, after = ((side > 0) & again[np.searchsorted(keys, side)] for side in (left, right))
                original, anchor, first, end, gram, kind = (unpacked(row[name], of) for name, of in _KINDS.items())
                # A window that reaches far enough beyond one side only needs that side again.
                first = np.where(before, first, np.maximum(first, gram - extra + half))
                end = np.where(after, end, np.minimum(end, gram - half + 1))
                kept = (before | after) & (first < end)
                yield _packed_row(row["block"], [original, *(x[kept] for x in (anchor, first, end, gram, kind))], _FOUND)

    sides = stored_by_block(blocks.join(hashed, "block", "left").mapInArrow(with_sides, _SIDES), "anchors")
    again = exchange(sides, send_sides, count_sides, [np.uint8], buckets, key_bytes=8)
    return stored_by_block(sides.join(again, "block", "left").mapInArrow(repeated, _FOUND), "repeated_anchors")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, with_text: bool = False
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller document id, or an earlier byte of the same document; strings
    are judged on the input and never span documents.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept.  ``kept`` is the
    remaining text if ``with_text`` is set, else null; characters that a cut leaves
    incomplete are dropped from it, not from the digest.  A null text is empty.
    ``length`` is between 40 and 150.  An empty table gives no rows.
    """
    blocks = text_blocks(docs, id_col, text_col, _BLOCK_BYTES)
    buckets = text_bytes(blocks) // _BUCKET_BYTES + 1
    width = 2 * length - _GRAM
    most = _SORTED_TOGETHER // width

    def parts(row: dict) -> tuple:
        """Ids, texts, their hashes, anchors with their windows and places, and all hashes sorted."""
        ids, texts = texts_in(row)
        raw = texts.data.tobytes()
        whole = [hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
        whole = np.frombuffer(b"".join(whole), np.uint64) & ~np.uint64(1)  # anchors are odd
        found = anchors(texts, length)
        return ids, texts, whole, *found, np.unique(np.concatenate((whole, found[0])))

    def send_hashes(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, texts, whole, anchor, first, end, _, keys = parts(row)
        at = np.searchsorted(keys, anchor)
        counts = np.minimum(np.bincount(at, minlength=len(keys)), 2)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, np.searchsorted(keys, whole), ids)
        return keys, [counts, least]

    def count_hashes(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        times = np.diff(np.append(begins, len(keys)))
        again = (np.add.reduceat(values[0].astype(np.int64), begins) > 1).astype(np.uint8)
        return [np.repeat(again, times), np.repeat(np.minimum.reduceat(values[1], begins), times)]

    hashed = exchange(blocks, send_hashes, count_hashes, [np.uint8, np.int64], buckets, key_bytes=8)
    found = repeated_anchors(blocks, hashed, parts, length, buckets)

    def send_kinds(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        """Every anchor with its number of different surroundings."""
        anchor, kind = (unpacked(row[name], np.uint64) for name in ("anchor", "kind"))
        order = np.lexsort((kind, anchor))
        keys, counts = np.unique(anchor[order][_changes(anchor[order], kind[order])], return_counts=True)
        return keys, [counts]

    def count_kinds(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        many = (np.add.reduceat(values[0].astype(np.int64), begins) > most).astype(np.uint8)
        return [np.repeat(many, np.diff(np.append(begins, len(keys))))]

    crowds = exchange(found, send_kinds, count_kinds, [np.uint32], buckets, key_bytes=8)
    found = found.join(crowds.withColumnRenamed("answers", "crowds"), "block", "left")
    blocks = blocks.join(found, "block")

    def used(row: dict) -> tuple:
        """Ids, texts, which are originals, and the anchors with their windows; the last says which are crowded."""
        ids, texts = texts_in(row)
        original, anchor, first, end, _, _ = (unpacked(row[name], kind) for name, kind in _KINDS.items())
        of = np.searchsorted(texts.bounds, first, "right") - 1
        crowded = answered(row["crowds"], [np.uint8])[0][np.unique(anchor, return_inverse=True)[1]] == 1
        return ids, texts, original, anchor, first, end, of, crowded

    def surroundings(row: dict) -> tuple:
        """The anchors that are not crowded, the distinct surroundings among them, and the windows of the others."""
        ids, texts, original, anchor, first, end, of, crowded = used(row)
        single = _ranges(first[crowded], end[crowded])
        anchor, first, end, of = anchor[~crowded], first[~crowded], end[~crowded], of[~crowded]
        kind = hash_spans(texts.data, first, end + length - 1)
        place = first - texts.bounds[of]
        order = np.lexsort((place, ids[of], kind, anchor))
        return ids, texts, original, anchor, first, end, of, place, order, _changes(anchor[order], kind[order]), single

    def send_surroundings(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, texts, _, anchor, first, end, of, place, order, new, _ = surroundings(row)
        sent = order[new]
        padded = np.concatenate((texts.data, np.zeros(width, np.uint8)))
        raw = np.ndarray((len(padded) - width + 1, width), np.uint8, padded, 0, (1, 1))[first[sent]]
        sizes = end[sent] - first[sent] + length - 1
        raw[np.arange(width) >= sizes[:, None]] = 0
        return anchor[sent], [ids[of[sent]], place[sent], sizes, raw.reshape(-1).view(f"V{width}")]

    def find_first(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        return first_windows(keys, begins, values, length, width)

    kinds = [np.int64, np.int64, np.uint8, np.dtype(f"V{width}")]
    marked = exchange(blocks, send_surroundings, find_first, kinds, buckets, key_bytes=8)

    def send_windows(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, texts, _, _, first, end, _, crowded = used(row)
        start = _ranges(first[crowded], end[crowded])
        of = np.searchsorted(texts.bounds, start, "right") - 1
        key, check, order, new = window_order(texts.data, start, ids[of], length)
        sent = order[new]
        return key[sent], [ids[of[sent]], start[sent] - texts.bounds[of[sent]], check[sent]]

    def with_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            any_crowded = [bool(answered(c.as_py(), [np.uint8])[0].any()) for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(any_crowded, pa.bool_()))], names=["block"])

    crowded_blocks = crowds.select("block", "answers").mapInArrow(with_crowded, "block long")
    if not crowded_blocks.isEmpty():
        # A window takes more room than its share of the text, so there are more buckets.
        asked = blocks.join(crowded_blocks, "block", "left_semi")
        single = exchange(asked, send_windows, first_of_equal, [np.int64, np.int64, np.uint64], 4 * buckets, key_bytes=8)
        blocks = blocks.join(single.withColumnRenamed("answers", "single"), "block", "left")
    else:
        blocks = blocks.withColumn("single", F.lit(None).cast("array<binary>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, texts, original, _, first, end, _, _, order, new, single = surroundings(row)
                masks = answered(row["answers"], [np.uint64, np.uint64])
                windows = (end - first)[order]
                of = np.repeat(np.arange(len(order)), windows)
                offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
                entry = (np.cumsum(new) - 1)[of]
                mask = np.where(offset < 64, *(m[entry] for m in masks)) if len(of) else np.zeros(0, np.uint64)
                kept = new[of] & ((mask >> (offset % 64).astype(np.uint64)) & np.uint64(1)).astype(bool)
                repeated = (first[order][of] + offset)[~kept]
                if len(single):
                    of = np.searchsorted(texts.bounds, single, "right") - 1
                    _, _, order, new = window_order(texts.data, single, ids[of], length)
                    earliest = answered(row["single"], [np.uint8])[0][np.cumsum(new) - 1] == 1
                    repeated = np.concatenate((repeated, single[order[~(new & earliest)]]))
                change = np.zeros(len(texts.data) + 1, np.int32)
                np.add.at(change, repeated, 1)
                np.add.at(change, repeated + length, -1)
                sizes = np.diff(texts.bounds)
                copied = np.repeat(~original & (sizes >= length), sizes)
                yield _cut_texts(ids, texts, (np.cumsum(change[:-1]) > 0) | copied, with_text)

    return blocks.join(marked, "block", "left").mapInArrow(cut, _RESULT)


def _cut_texts(ids: np.ndarray, texts: Texts, removed: np.ndarray, with_text: bool) -> pa.RecordBatch:
    rows = []
    for doc_id, a, b in zip(ids.tolist(), texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        gone = removed[a:b]
        kept = texts.data[a:b][~gone].tobytes()
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        text = kept.decode(errors="ignore") if with_text else None
        rows.append((doc_id, b - a, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), text))
    kinds = [pa.int64()] * 4 + [pa.string()] * 2
    names = [field.split()[0] for field in _RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
