"""Words, hashes and n-grams of batches of texts as numpy arrays.

Texts are handled as UTF-8 bytes.  A null text counts as empty.  Batches are cut into
slices of a few megabytes, so memory does not depend on the batch; only a single text
longer than a slice needs memory in proportion to its own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes that belong to a word.  Blank-separated words end at a space or at 0x09-0x0D;
# letter words hold digits, a-z and every byte of a non-ASCII character.
_codes = np.arange(256)
BLANK_SEPARATED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
LETTERS_AND_DIGITS = (
    ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80)
)

# Odd 64-bit multipliers with well-mixed bits.
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _M1
    x = x ^ (x >> np.uint64(29))
    x = x * _M2
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """A slice of texts: their joined bytes and where each begins (one more entry than texts)."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        return Texts(_LOWER[self.data], self.bounds, self.first)


@dataclass
class Words:
    """Words of a slice of texts; words ``of[i]`` to ``of[i + 1]`` belong to text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices; ``first`` is the row of a slice's first text."""
    for chunk, first in _chunks(column):
        sizes = np.diff(_offsets(chunk))
        bounds = _offsets(chunk)
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(sizes):
            k = max(i + 1, int(np.searchsorted(bounds, bounds[i] + slice_bytes, "right")) - 1)
            yield Texts(data[bounds[i] : bounds[k]], bounds[i : k + 1] - bounds[i], first + i)
            i = k


def _chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[pa.Array, int]]:
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count:
            chunk = chunk.fill_null("" if pa.types.is_string(chunk.type) else b"")
        yield chunk, first
        first += len(chunk)


def _offsets(chunk: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type) else np.int32
    if not len(chunk):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(chunk.buffers()[1], kind)
    return raw[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)


def words_of(texts: Texts, in_word: np.ndarray = BLANK_SEPARATED) -> Words:
    """Every maximal run of word bytes, with a 64-bit hash; runs never cross texts."""
    n = len(texts.data)
    inside = np.zeros(n + 1, bool)
    np.take(in_word, texts.data, out=inside[:n])
    cut = np.zeros(n + 1, bool)
    cut[texts.bounds] = True
    begins, ends = inside[:n].copy(), inside[:n].copy()
    begins[1:] &= ~inside[: n - 1] | cut[1:n] if n else begins[1:]
    ends &= ~inside[1:] | cut[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, hash_spans(texts.data, start, end), np.searchsorted(start, texts.bounds))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, 0, (1,))
    size = end - start
    out = mix((eights[start] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64) * _M2)
    longer, at = np.flatnonzero(size > 8), 8
    while len(longer):
        rest = size[longer] - at
        out[longer] = mix(out[longer] * _M1 + (eights[start[longer] + at] & _MASKS[np.minimum(rest, 8)]))
        longer, at = longer[rest > 8], at + 8
    return out


def hash_text(text: str | bytes) -> int:
    """The hash that ``words_of`` gives to this word."""
    raw = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    return int(hash_spans(raw, np.zeros(1, np.int64), np.array([len(raw)]))[0])


def _factors(k: int) -> list[np.uint64]:
    return [np.uint64(pow(int(_M1), i + 1, 1 << 64)) for i in range(k)]


def shingle_sets(words: Words, k: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``k`` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    h, of, factors = words.hash, words.of, _factors(k)
    runs = np.zeros(max(0, len(h) - k + 1), np.uint64)
    for i, f in enumerate(factors):
        runs += h[i : i + len(runs)] * f
    runs = mix(runs + np.uint64(k))
    sets = []
    for a, b in zip(of[:-1], of[1:]):
        if b - a >= k:
            found = np.sort(runs[a : b - k + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            short = sum((h[a + i : a + i + 1] * factors[i] for i in range(b - a)), np.zeros(1, np.uint64))
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
