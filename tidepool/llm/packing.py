"""Pack tokenized documents into training sequences of a fixed length, as few as possible.

Only the lengths of documents matter for a packing, and at most ``limit`` lengths differ. So the
corpus is reduced to a histogram: how many pieces have each length. ``plan`` packs that histogram,
however many documents stand behind it, and the result says which share of each length goes where.
Documents are then numbered within their length by Spark, in salted groups, and look up their place.

The packing is bin completion by branch and bound. A filling is the set of pieces that completes a
sequence around the longest piece left. Best-fit decreasing gives the first solution; the search
then tries fillings that no other filling dominates, those with the least waste first, and turns
back as soon as the waste so far rules out a better solution. A filling is used as often as the
histogram allows, so depth follows the number of lengths, not of documents.

Rows: a null or empty text is one piece of one token (the end). Repeated ids are packed like any
other rows. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow, stored
from tidepool.llm.text_arrays import slices

# The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SALTS = 64       # groups that number the pieces of one length
FILLINGS = 12    # fillings that the search tries for one sequence
STEPS = 20_000   # fillings that the search places before it settles for the best packing found


class Tokenizer:
    """Merge ranks of a byte-level vocabulary; each worker builds its encoder once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.encoder = ranks, None

    def __getstate__(self):
        return {"ranks": self.ranks, "encoder": None}

    def encode(self, text: str) -> list[int]:
        if self.encoder is None:
            self.encoder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self.encoder.encode_ordinary(text)


def pieces(docs: DataFrame, ranks: dict[bytes, int], limit: int, end: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's ids, followed by ``end``, in pieces of ``limit`` tokens; what is left over
    comes first: (doc_id, piece, start, length, ids_crc32), and ``ids`` if asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*shared.value.encode(text or ""), end], "<u4")
                cuts = [0, *range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), *[ids[a:b]] * keep_ids)
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)


def best_fit(counts: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: (lengths in a sequence, number of such sequences)."""
    bins: dict[int, list[list]] = {}  # free space: [lengths, number]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = min((r for r in bins if r >= length), default=None)
            if free is None:
                each = limit // length
                full, rest = divmod(left, each)
                for times, number in ((each, full), (rest, 1)):
                    if times and number:
                        bins.setdefault(limit - times * length, []).append([(length,) * times, number])
                left = 0
                continue
            held, number = bins[free].pop()
            if not bins[free]:
                del bins[free]
            each = min(free // length, left)
            used = min(number, left // each)
            bins.setdefault(free - each * length, []).append([held + (length,) * each, used])
            if number > used:
                bins.setdefault(free, []).append([held, number - used])
            left -= used * each
    return [(tuple(held), number) for some in bins.values() for held, number in some]


def fewest(counts: dict[int, int], limit: int) -> int:
    """Sequences that any packing needs: for each threshold, pieces longer than ``limit`` less the
    threshold stand alone with the medium ones that exceed half, and the rest must fit around them."""
    sizes = np.array(sorted(counts), np.int64)
    number = np.array([counts[s] for s in sizes.tolist()], np.int64)
    if not len(sizes):
        return 0
    pieces, tokens = np.concatenate(([0], number.cumsum())), np.concatenate(([0], (sizes * number).cumsum()))
    half = int(np.searchsorted(sizes, limit // 2, "right"))
    low = np.concatenate(([0], sizes[:half]))
    large = np.searchsorted(sizes, limit - low, "right")  # from here on pieces stand alone
    free = (pieces[large] - pieces[half]) * limit - (tokens[large] - tokens[half])
    over = tokens[half] - tokens[np.searchsorted(sizes, low)] - free
    return int((pieces[-1] - pieces[half] + np.maximum(0, -(-over // limit))).max())


def _fits(parts: tuple[int, ...], into: tuple[int, ...]) -> bool:
    """Whether the parts can be packed into spaces of the given sizes."""
    if not parts:
        return True
    tried = set()
    for i, space in enumerate(into):
        if space >= parts[0] and space not in tried:
            tried.add(space)
            if _fits(parts[1:], tuple(sorted((*into[:i], *into[i + 1:], space - parts[0]), reverse=True))):
                return True
    return False


def fillings(counts: dict[int, int], space: int, most: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``space``, the fullest first. One filling dominates another whose
    pieces fit into the spaces of its own: swapping them never costs a sequence."""
    if counts.get(space):
        return [(space,)]  # one piece that fits exactly dominates all else
    sizes = sorted((s for s, n in counts.items() if n and s <= space), reverse=True)
    rising = sizes[::-1]
    found: list[tuple[int, ...]] = []
    looks = 0

    def fill(free: int, held: tuple[int, ...], largest: int) -> None:
        nonlocal looks
        full = True
        for i in range(bisect_right(rising, min(free, largest)) - 1, -1, -1):
            size = rising[i]
            if held.count(size) < counts[size]:
                full = False
                looks += 1
                if looks > 30 * most:
                    break
                fill(free - size, (*held, size), size)
        if full:
            found.append(held)

    fill(space, (), space)
    for size in sizes:  # pairs that fit exactly, which the search above may not reach
        if len(found) > 60 * most or size * 2 < space:
            break
        if counts.get(space - size, 0) > (size * 2 == space):
            found.append((size, space - size))
    found = sorted(set(found), key=lambda f: (space - sum(f), len(f)))
    kept: list[tuple[int, ...]] = []
    for filling in found:
        if len(kept) == most:
            break
        if not any(len(filling) <= 8 and _fits(filling, other) for other in kept):
            kept.append(filling)
    return kept


def plan(counts: dict[int, int], limit: int, steps: int = STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram {length: number}: (lengths in a sequence, number of such sequences)."""
    counts = {s: n for s, n in counts.items() if n}
    best = best_fit(counts, limit)
    bound, total = fewest(counts, limit), sum(s * n for s, n in counts.items())
    size = sum(n for _, n in best)
    # each open node: what is left, sequences so far, their waste, and how they are filled
    open_nodes = [(counts, 0, 0, ())]
    while open_nodes and size > bound and steps:
        left, used, waste, filled = open_nodes.pop()
        if waste > (size - 1) * limit - total or (left and used + fewest(left, limit) >= size):
            continue
        if not left:
            best, size = _unrolled(filled), used
            continue
        steps -= 1
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        for filling in reversed(fillings(rest, limit - longest)):
            held = (longest, *filling)
            times = min(left[s] // held.count(s) for s in set(held))
            # use the filling as often as possible, but also once, where that could matter
            for again in sorted({1, times}):
                after = {s: m for s, n in left.items() if (m := n - again * held.count(s))}
                open_nodes.append((after, used + again, waste + again * (limit - sum(held)), (filled, held, again)))
        if len(open_nodes) > 50_000:
            break
    return best


def _unrolled(filled: tuple) -> list[tuple[tuple[int, ...], int]]:
    found = []
    while filled:
        filled, held, times = filled
        found.append((held, times))
    return found


def _places(packed: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, number of the first piece, how many, first sequence, offset). The
    pieces of one row take consecutive sequences."""
    rows, next_of, sequence = [], {}, 0
    for held, times in packed:
        offset = 0
        for length in held:
            first = next_of.get(length, 0)
            rows.append((length, first, times, sequence, offset))
            next_of[length] = first + times
            offset += length
        sequence += times
    return rows


def pack(found: DataFrame, limit: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...). Sequences hold
    at most ``limit`` tokens, without gaps."""
    spark = found.sparkSession
    salted = stored(found.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)).cast("int")), "pieces")
    groups = [tuple(r) for r in salted.groupBy("length", "salt").count().collect()]  # at most limit x SALTS rows
    counts, first = {}, []
    for length, salt, number in sorted(groups):
        first.append((length, salt, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + number
    places: dict[int, list] = {}
    for length, start, *rest in sorted(_places(plan(counts, limit))):
        places.setdefault(length, []).append((start, *rest))
    shared = spark.sparkContext.broadcast(({(a, b): n for a, b, n in first},
                                           {k: np.array(v, np.int64).T for k, v in places.items()}))
    names = found.columns

    def place(batches: Iterator[pa.RecordBatch]):
        start_of, places = shared.value
        group, seen = None, 0
        for batch in batches:
            length, salt = (batch.column(c).to_numpy() for c in ("length", "salt"))
            cuts = [0, *(np.flatnonzero((np.diff(length) != 0) | (np.diff(salt) != 0)) + 1).tolist(), len(length)]
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b == a:
                    continue
                here = int(length[a]), int(salt[a])
                if here != group:
                    group, seen = here, 0
                number = start_of[here] + seen + np.arange(b - a)
                seen += b - a
                start, _, first, at = places[here[0]]
                row = np.searchsorted(start, number, "right") - 1
                sequence[a:b], offset[a:b] = first[row] + number - start[row], at[row]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    ordered = salted.repartition("length", "salt").sortWithinPartitions("length", "salt")
    return in_arrow(ordered, place, f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, from packed pieces with ``ids``: (sequence_id, ids)."""
    held = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(held, lambda x: x["ids"])).alias("ids"))
