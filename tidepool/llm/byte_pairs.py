"""Byte-level BPE: texts to token ids and back, by the merge ranks of a public vocabulary.

A text is split into words; a word's bytes are merged pair by pair, lowest rank first.
Each Python worker folds the merges once per distinct word and looks repeated words up, so the work
follows its vocabulary. Documents never move between executors. Decoding concatenates the
bytes of each id, which gives back the very bytes of the text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow
from tidepool.llm.text_arrays import slices

# The vocabulary's split pattern. White space is spelled out as the Unicode property, which
# leaves out the control characters that Python counts as space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_WORDS = 500_000  # words a Python worker remembers before it starts afresh


class Vocabulary:
    """Merge ranks, and the ids of words met so far. The latter stay in the worker that has
    received the vocabulary, so its next tasks start with them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a rank file (a line each: base64 bytes, blank, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Fold the ranked merges over one word: join the neighbours whose union has the lowest
    rank, the leftmost first, until no union is a token."""
    if word in ranks:
        return [ranks[word]]
    end = len(word)
    after = list(range(1, end + 1))     # where the part that starts here ends
    before = list(range(-1, end))       # where the part to its left starts
    waiting = [(ranks[word[i:i + 2]], i, i + 2) for i in range(end - 1) if word[i:i + 2] in ranks]
    heapq.heapify(waiting)

    def offer(start: int, stop: int) -> None:
        rank = ranks.get(word[start:stop])
        if rank is not None:
            heapq.heappush(waiting, (rank, start, stop))

    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = after[start]
        if middle <= start or middle >= stop or after[middle] != stop:
            continue  # one of the two has been merged otherwise since
        after[start], after[middle] = stop, -1
        if stop < end:
            before[stop] = start
            offer(start, after[stop])
        if start > 0:
            offer(before[start], stop)
    parts, start = [], 0
    while start < end:
        parts.append(ranks[word[start:after[start]]])
        start = after[start]
    return parts


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of the whole ``text`` of each row: (doc_id, ids). Every row gives a row; a
    null or empty text has no ids. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def run(batches: Iterator[pa.RecordBatch]):
        table, split, known = shared.value.ranks, regex.compile(WORDS).findall, shared.value.known
        for batch in slices(batches):
            ids = []
            for text in batch.column(1).to_pylist():
                found = split(text or "")
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in set(found).difference(known):
                    known[word] = np.array(merge(word.encode(), table), np.int32).tobytes()
                ids.append(b"".join(map(known.__getitem__, found)))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             ["doc_id", "ids"])

    return in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                    "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded`` to rows (doc_id, ids): the bytes of all ids, concatenated."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]):
        table = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [b"".join(map(table.__getitem__, ids or ())) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return in_arrow(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded binary")
