"""Benchmark passages in documents, also where they were slightly edited.

A passage with at most k edits keeps all but k * q of its character q-grams (the q-gram
lemma), and keeps them close to one diagonal: the difference of the places in the document and
in the benchmark text changes by at most k. So shared q-grams are counted in overlapping
diagonal bands, and only a band that reaches the bound is aligned.

Benchmark texts of under 40 bytes are too short to tell an edit from another text. They are searched
for as they are, from the start of a word to the end of one.

Texts are compared without regard to the case of A-Z, and a run of blanks and punctuation
counts as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow
from tidepool.llm.text_arrays import byte_view, rolling_sums, slices, span_hashes

GRAM = 10                # bytes of a q-gram
EDITS_PERCENT = 5        # edits allowed per 100 bytes of a benchmark text
LEAST_BYTES = 40         # shorter benchmark texts must be equal
BLOCK_BYTES = 1 << 20    # benchmark text that is searched for in one pass over the documents
SLOT_BITS = 22

_PLAIN = np.full(256, 32, np.uint8)
for _range in (range(48, 58), range(97, 123), range(128, 256)):
    _PLAIN[list(_range)] = list(_range)
_PLAIN[65:91] = range(97, 123)


def plain(data: np.ndarray, offsets: np.ndarray):
    """Bytes in the form that is compared, the offsets of the texts in it, and where each
    byte comes from."""
    text = _PLAIN[data]
    blank = text == 32
    keep = np.ones(len(text), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[offsets[:-1][offsets[:-1] < len(text)]] = True
    origin = np.flatnonzero(keep)
    return text[origin], np.searchsorted(origin, offsets), origin


@dataclass
class Passages:
    """A block of benchmark texts with the table of its q-grams."""
    ids: list[int]
    data: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray      # most edits, for each text
    least: np.ndarray      # least shared q-grams, for each text
    grams: np.ndarray      # sorted hashes
    places: np.ndarray     # where each is, in data
    slots: np.ndarray      # whether any q-gram has the last bits
    short: np.ndarray      # sorted hashes of the short texts; their ids follow those of the others
    short_sizes: list[int]
    short_words: np.ndarray  # words of each short text


def index_passages(ids: list[int], texts: list[str]) -> Passages | None:
    data, offsets, _ = plain(*byte_view(pa.array(texts, pa.string())))
    long = [k for k in range(len(ids)) if offsets[k + 1] - offsets[k] >= LEAST_BYTES]
    brief = {k: text for k in range(len(ids)) if offsets[k + 1] - offsets[k] < LEAST_BYTES
             and (text := data[offsets[k]:offsets[k + 1]].tobytes().strip(b" "))}
    if not long and not brief:
        return None
    together, ends = byte_view(pa.array(brief.values(), pa.binary()))
    short = span_hashes(rolling_sums(together), ends[:-1], ends[1:])
    by_hash, brief_ids = np.argsort(short, kind="stable"), [ids[k] for k in brief]
    short_words = np.array([text.count(b" ") + 1 for text in brief.values()], np.int64)
    pieces = [data[offsets[k]:offsets[k + 1]] for k in long]
    data, size = np.concatenate([data[:0], *pieces]), np.array([len(x) for x in pieces], np.int64)
    offsets = np.concatenate(([0], np.cumsum(size)))
    places = np.concatenate([np.zeros(0, np.int64)] + [np.arange(a, b - GRAM + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    grams = span_hashes(rolling_sums(data), places, places + GRAM)
    order = np.argsort(grams, kind="stable")
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[(grams & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)] = True
    edits = size * EDITS_PERCENT // 100
    return Passages([ids[k] for k in long] + [brief_ids[k] for k in by_hash], data, offsets, edits, size - GRAM + 1 - GRAM * edits,
                    grams[order], places[order], slots, short[by_hash], sorted({len(text) for text in brief.values()}), short_words[by_hash])


def align(text: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn some part of ``text`` into ``passage``, and that part. ``text``
    is cut to the band, so every row of the table is one array operation. A cell holds the
    edits and, below them, where the part starts."""
    unit, n = 1 << 32, len(text)
    column = np.arange(n + 1, dtype=np.int64)
    row = column.copy()
    for letter in passage.tolist():
        down = row + unit
        down[1:] = np.minimum(down[1:], row[:-1] + np.where(text == letter, 0, unit))
        row = np.minimum.accumulate(down - column * unit) + column * unit
    end = int(np.argmin(row >> 32))
    return int(row[end] >> 32), int(row[end] & (unit - 1)), end


def _find_short(known: Passages, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, start, end) for each short benchmark text found in texts in compared form."""
    letter = np.concatenate(([False], data != 32, [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
    ends = letter[:-1] & (~letter[1:] | edge)
    row = np.searchsorted(offsets, starts, "right") - 1
    sums = rolling_sums(data)
    for size in known.short_sizes:
        inside = starts + size <= offsets[row + 1]
        a, r = starts[inside], row[inside]
        whole = ends[a + size]
        a, r = a[whole], r[whole]
        hashes = span_hashes(sums, a, a + size)
        first, last = (np.searchsorted(known.short, hashes, side) for side in ("left", "right"))
        for k in np.flatnonzero(last > first).tolist():
            for item in range(first[k], last[k]):
                yield int(r[k]), len(known.edits) + item, int(a[k]), int(a[k]) + size


def find_passages(known: Passages, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) for each benchmark text found, in bytes of the row."""
    raw, raw_offsets = byte_view(column)
    data, offsets, origin = plain(raw, raw_offsets)
    short = [(r, item, int(origin[a]) - int(raw_offsets[r]), int(origin[z - 1]) + 1 - int(raw_offsets[r]), 0)
             for r, item, a, z in _find_short(known, data, offsets)] if known.short_sizes else []
    if len(data) < GRAM or not len(known.edits):
        return short
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(rolling_sums(data), at, at + GRAM)
    hit = known.slots[(grams & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)]
    # a passage needs so many hits within its own length
    reach = int((np.diff(known.offsets) + known.edits).max())
    sums = np.concatenate(([0], np.cumsum(hit)))
    at = np.flatnonzero(hit)
    around = sums[np.minimum(at + reach, len(hit))] - sums[np.maximum(at - reach, 0)]
    at = at[around >= known.least.min()]
    first, last = (np.searchsorted(known.grams, grams[at], side) for side in ("left", "right"))
    count = last - first
    at = np.repeat(at, count)
    place = known.places[np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
    item = np.searchsorted(known.offsets, place, "right") - 1
    row = np.searchsorted(offsets, at, "right") - 1
    diagonal = at - (place - known.offsets[item]) + reach
    width = 2 * (known.edits[item] + 1)
    found: dict[tuple[int, int, int], tuple[int, int, int, int, int]] = {}
    for half in (0, 1):
        band = (diagonal + half * (width // 2)) // width
        bands, count = np.unique(np.stack((row, item, band), 1), axis=0, return_counts=True) if len(at) else ([], [])
        for (r, i, b), n in zip(bands, count, strict=True):
            if n < known.least[i]:
                continue
            k, size = int(known.edits[i]), int(known.offsets[i + 1] - known.offsets[i])
            low = int(b) * 2 * (k + 1) - half * (k + 1) - reach
            a = max(low - k, int(offsets[r]))
            z = min(low + 2 * (k + 1) + size + k, int(offsets[r + 1]))
            edits, start, end = align(data[a:z], known.data[known.offsets[i]:known.offsets[i + 1]])
            if edits <= k:
                start, end = int(origin[a + start]), int(origin[a + end - 1]) + 1
                found.setdefault((int(r), int(i), end), (int(r), int(i), start - int(raw_offsets[r]), end - int(raw_offsets[r]), edits))
    return [*found.values(), *short]


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each to be sent to all tasks."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_BYTES:
            if found := index_passages(ids, texts):
                yield found
            ids, texts, size = [], [], 0
    if texts and (found := index_passages(ids, texts)):
        yield found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark texts (item_id, text) found in documents (doc_id, text).

    Returns (doc_id, item_id, start, end, edits): the place in the text in bytes of UTF-8, the
    end exclusive. A text that occurs twice in a document gives two rows. Null and empty
    texts match nothing, and benchmark texts under 40 bytes must be equal. Other columns are ignored. Repeated rows
    of documents each give their rows."""
    schema = "doc_id long, item_id long, start int, end int, edits int"
    results = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared):
            for batch in slices(batches):
                found = find_passages(shared.value, batch.column(1))
                row, item, start, end, edits = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([shared.value.ids[i] for i in item], pa.int64()),
                     *(pa.array(x, pa.int32()) for x in (start, end, edits))], ["doc_id", "item_id", "start", "end", "edits"])

        results = results.unionByName(in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema))
    return results


def decontaminate(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The documents in which no benchmark text is found, with all their columns. Rows are
    judged and kept where they are; none moves between executors. A benchmark text of under 40 bytes and
    fewer than ``least_words`` words, like "yes" or "new york", says nothing about where a document comes from and drops none."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared):
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                known = shared.value
                clean[[row for row, item, *_ in find_passages(known, batch.column(batch.schema.names.index("text")))
                       if item < len(known.edits) or known.short_words[item - len(known.edits)] >= least_words]] = False
                yield batch.filter(pa.array(clean))

        docs = in_arrow(docs, run, docs.schema)
    return docs
