"""Texts as numpy arrays: words and word n-grams of many texts at once.

Spark hands each task Arrow batches of texts. These helpers turn a batch into flat arrays
(bytes, word starts, 64-bit hashes), so the work per word is vectorised. ``slices`` cuts
batches by bytes, which bounds a task's memory by the longest single text.

Words are runs of anything but blank, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all inputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 4096)
        for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text starts and ends
    (n + 1 offsets). A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text, at least one row each."""
    for batch in batches:
        column = batch.column(batch.schema.names.index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64) + 16) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def rolling_sums(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any byte span."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts, ends) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end): equal bytes give equal hashes."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray):
    """Start and end of every word, and the index of its text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1]
    after = np.concatenate((space[1:], [True])) | edge[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray):
    """Start, end, text index and case-folded hash of every word."""
    starts, ends, owner = words(data, offsets)
    return starts, ends, owner, span_hashes(rolling_sums(data, fold=True), starts, ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on (shorter by n - 1)."""
    count = max(len(hashes) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for j in range(n):
        total = total * _ODD + hashes[j:j + count]
    return mix(total)


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-word shingles of each text, as 64-bit hashes. A text of fewer
    words has one shingle, its whole sequence; a text without words has none."""
    data, offsets = byte_view(column)
    _, _, owner, hashes = word_hashes(data, offsets)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    grams = gram_hashes(hashes, n)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(grams[a:b - n + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            sets.append(gram_hashes(hashes[a:b], b - a) if b > a else grams[:0])
    return sets
