"""Remove byte strings that occur earlier in the corpus, keeping the first copy of each.

A byte goes if some string of ``length`` bytes that covers it also starts earlier: in a document
with a smaller doc_id, or before it in the same one. The longest previous factor of a place tells
just that: it is at least ``length`` where the text from there on repeats an earlier one for
so long. One suffix array of the whole corpus would need one machine, so its relevant parts
are built in many tasks:

* Places whose surroundings are equal share an anchor (see ``anchors``), so each anchor's
  occurrences are compared on their own.
* An occurrence whose whole surroundings occurred before repeats them in full.
* Where surroundings differ, a passage begins or ends. There the suffixes are put in order,
  and the next smaller place before each one in that order is its earlier match. Only the first
  ``length`` bytes of a suffix count, so it is ordered by their 64-bit hash: equal ones stand
  side by side, by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.anchors import SEED, find_anchors
from tidepool.llm.stages import in_arrow, stored, whole_groups
from tidepool.llm.text_arrays import byte_view, mix, rolling_sums, slices, span_hashes

CROWDED = 10_000  # surroundings of one anchor that a task compares; more are aggregated by Spark

PLACES = "doc_id long, start long, end long, anchor long"


def _surroundings(column: pa.Array, length: int):
    """The anchors of each text with the bytes around them that windows with the anchor reach."""
    data, offsets = byte_view(column)
    sums = rolling_sums(data)
    places, anchors = find_anchors(data, offsets, length, sums)
    owner = np.searchsorted(offsets, places, "right") - 1
    low = np.maximum(places - (length - SEED), offsets[owner])
    high = np.minimum(places + length, offsets[owner + 1])
    return data, offsets, sums, owner, anchors, places, low, high


def _places(length: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            _, offsets, sums, owner, anchors, places, low, high = _surroundings(batch.column(1), length)
            around = mix(span_hashes(sums, low, high) + ((places - low) * 4096 + high - places).astype(np.uint64))
            base = offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(low - base), pa.array(high - base),
                 pa.array(anchors.view(np.int64)), pa.array(around.view(np.int64))],
                ["doc_id", "start", "end", "anchor", "around"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]):
    """Over places sorted by anchor, surroundings and place: those whose surroundings occurred
    before (without ``anchor``), and the first of each surroundings where an anchor has several.
    Only the first place of the current anchor is carried from batch to batch."""
    head = None  # anchor's first place: (row values, whether it was passed on)
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, start, end, anchor, around = (x.to_numpy() for x in batch.columns)
        n = len(doc)
        before = [np.concatenate(([x[0] if last is None else y], x[:-1])) for x, y in
                  zip((doc, start, anchor, around), last or (0,) * 4, strict=True)]
        new_anchor = anchor != before[2]
        new_anchor[0] |= last is None
        new_around = new_anchor | (around != before[3])
        # a repeated row of the same document is no earlier place
        repeats = np.flatnonzero(~new_around & ((doc != before[0]) | (start != before[1])))
        several = new_around & ~new_anchor
        heads = np.maximum.accumulate(np.where(new_anchor, np.arange(n), -1))
        first = np.unique(heads[several])
        rows = np.concatenate((np.flatnonzero(several), first[first >= 0]))
        out = [[doc[repeats], start[repeats], end[repeats], np.zeros(len(repeats), np.int64)],
               [doc[rows], start[rows], end[rows], anchor[rows]]]
        if len(first) and first[0] < 0 and not head[1]:
            out.append([np.array([x]) for x in head[0]])
            head = (head[0], True)
        if heads[-1] >= 0:
            k = heads[-1]
            head = ((doc[k], start[k], end[k], anchor[k]), k in first)
        last = (doc[-1], start[-1], anchor[-1], around[-1])
        columns = [np.concatenate(x) for x in zip(*out, strict=True)]
        none = np.arange(len(columns[0])) < len(repeats)
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:3]), pa.array(columns[3], mask=none)],
                                         ["doc_id", "start", "end", "anchor"])


def _suffixes(table: pa.Table, length: int):
    """Hash, document and place of the windows in each row's bytes, and the row."""
    data, offsets = byte_view(table.column("bytes"))
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[row] + step
    return (span_hashes(rolling_sums(data), at, at + length), table.column("doc_id").to_numpy()[row],
            table.column("start").to_numpy()[row] + step, row)


def _earlier_matches(length: int):
    """Within each anchor's surroundings, the windows that have an earlier match."""
    def run(batches: Iterator[pa.RecordBatch]):
        for table, starts in whole_groups(batches, ["anchor"], rows=4096):
            suffix, doc, at, row = _suffixes(table, length)
            group = np.searchsorted(starts, row, "right").astype(np.uint64)
            suffix = mix(suffix + group)
            order = np.lexsort((at, doc, suffix)) if len(np.unique(suffix)) < len(suffix) else np.zeros(0, np.int64)
            suffix, doc, at = suffix[order], doc[order], at[order]
            # the previous smaller place of equal suffixes is the one before
            found = np.flatnonzero((suffix[1:] == suffix[:-1])) + 1
            first = np.maximum.accumulate(np.where(np.concatenate(([True], suffix[1:] != suffix[:-1])), np.arange(len(suffix)), 0)) if len(suffix) else found
            found = found[(doc[found] != doc[first[found]]) | (at[found] != at[first[found]])]
            yield _runs(doc[found], at[found], length)
    return run


def _runs(doc: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    """Windows (document, place) as spans, neighbours joined."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)
    end = np.ones(len(doc), bool)
    end[:-1] = new[1:]
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(at[new]), pa.array(at[end] + length)], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, start, end): spans that together cover every byte that repeats an earlier
    string of ``length`` bytes. Spans may overlap."""
    docs = docs.where("doc_id is not null and octet_length(text) >= %d" % length)
    places = in_arrow(docs, _places(length), PLACES + ", around long")
    compared = stored(in_arrow(places.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "start"),
                               _compare, PLACES), "places")
    edges = compared.where("anchor is not null")
    wanted = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            count = np.diff(batch.column(2).offsets.to_numpy())
            flat = batch.column(2).flatten()
            start, end, anchor = (flat.field(k).to_numpy() for k in range(3))
            data, offsets = byte_view(batch.column(1))
            row = np.repeat(np.arange(len(count)), count)
            whole = memoryview(data)
            pieces = [bytes(whole[a:b]) for a, b in zip((offsets[row] + start).tolist(), (offsets[row] + end).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(start), pa.array(anchor),
                                              pa.array(pieces, pa.binary())], ["doc_id", "start", "anchor", "bytes"])

    around = in_arrow(docs.join(wanted, "doc_id"), cut, "doc_id long, start long, anchor long, bytes binary")
    sizes = edges.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor")
    around = stored(around.join(sizes.withColumn("many", F.lit(True)), "anchor", "left"), "surroundings")

    few = in_arrow(around.where("many is null").drop("many").repartition("anchor").sortWithinPartitions("anchor"),
                   _earlier_matches(length), "doc_id long, start long, end long")

    def windows(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches, "bytes"):
            suffix, doc, at, _ = _suffixes(pa.Table.from_batches([batch]), length)
            yield pa.RecordBatch.from_arrays([pa.array(suffix.view(np.int64)), pa.array(doc), pa.array(at)], ["suffix", "doc_id", "start"])

    many = in_arrow(around.where("many").drop("many"), windows, "suffix long, doc_id long, start long")
    first = many.groupBy("suffix").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    many = (many.join(first, "suffix").where("struct(doc_id, start) <> first")
            .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return compared.where("anchor is null").drop("anchor").unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """What stays of each document (doc_id, text) without its repeated bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes`` before, ``spans`` (the removed runs
    as structs of start and end in bytes) and ``kept``, the other bytes in a row. Since a run
    may end within a character, that is binary. A null text counts as empty. Rows without a
    doc_id have no place in the order: they stay whole and remove nothing. Rows that repeat a
    doc_id count as one document, so they don't remove each other. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = (repeated_spans(docs, length, crowded).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            kept, runs, size = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2), strict=True):
                text = text or b""
                joined: list[list[int]] = []
                if found.is_valid:
                    ends = found.values
                    for a, b in sorted(zip(ends.field(0).to_pylist(), ends.field(1).to_pylist(), strict=True)):
                        if joined and a <= joined[-1][1]:
                            joined[-1][1] = max(joined[-1][1], b)
                        else:
                            joined.append([a, b])
                edges = [0, *(x for ab in joined for x in ab), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                runs.append([{"start": a, "end": b} for a, b in joined])
                size.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    return in_arrow(docs.join(spans, "doc_id", "left"), run,
                    "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
