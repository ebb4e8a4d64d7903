"""Phrases of two to five words that occur together far more often than their parts suggest.

Each task counts phrases in a HAT-trie: a shallow trie of word ids whose leaves are containers of
hashed phrases. A container that grows too large bursts into several by the next word. When the trie
is full, its largest subtrees leave it whole, as sorted runs of counted phrases, and Spark adds up
the runs.

A frequent phrase has only frequent parts. So words are counted first, then pairs of frequent words,
triples of frequent pairs and so on, by hash, and last the frequent ones as text. What is frequent
travels as a bit field of fixed size over hashes: two hashes that share a bit cost work, never a
wrong count, as the last pass counts the phrases themselves.

Rows: a null text counts as empty, a null ``lang`` as ``und``. Repeated rows count each time. An empty
table gives no phrases. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow, stored
from tidepool.llm.text_arrays import byte_view, gram_hashes, mix, rolling_sums, slices, span_hashes

LONGEST = 5
BURST = 1 << 15     # phrases in a container before it bursts
MOST = 1 << 20      # phrases in a task's trie before subtrees leave it
WAYS = 4            # a container bursts into 2**WAYS, by that many bits of the next word's id
BITS = 26           # the bit fields have 2**BITS bits
SENT = 40           # bits of a hash that are exchanged
SALTS = 64          # groups in which the best phrases of a language are looked for first

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_CUT = np.zeros(256, bool)
_CUT[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class Container:
    """Phrases as arrays: hash, count and a row of ids for each word."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, rows: tuple) -> None:
        self.parts.append(rows)
        self.size += len(rows[0])

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each phrase once, in the order of the hashes."""
        keys, counts, ids = (np.concatenate(x, axis=-1) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        rows = keys[order[first]], np.add.reduceat(counts[order], first), ids[:, order[first]]
        self.parts, self.size = [rows], len(first)
        return rows


class HatTrie:
    """Counts of phrases of ``size`` words."""

    def __init__(self, size: int, burst: int = BURST, most: int = MOST):
        self.size, self.burst, self.most = size, burst, most
        self.root = [Container() for _ in range(1 << WAYS)]

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add phrases by hash, count and ids (a row for each word)."""
        if len(keys):
            self._deal(self.root, 0, (keys, counts, ids))

    def _deal(self, branch: list, depth: int, rows: tuple) -> None:
        keys, counts, ids = rows
        way = (ids[depth] >> np.uint64(64 - WAYS)).astype(np.uint8)
        order = np.argsort(way, kind="stable")
        cuts = np.searchsorted(way[order], np.arange(len(branch) + 1)).tolist()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a == b:
                continue
            part = order[a:b]
            some = keys[part], counts[part], ids[:, part]
            if isinstance(branch[i], list):
                self._deal(branch[i], depth + 1, some)
                continue
            box = branch[i]
            box.add(some)
            if box.size > 2 * self.burst:
                held = box.merged()
                if box.size > self.burst and depth + 1 < self.size:
                    branch[i] = [Container() for _ in range(1 << WAYS)]
                    self._deal(branch[i], depth + 1, held)

    def _boxes(self, node) -> list[Container]:
        return [b for child in node for b in self._boxes(child)] if isinstance(node, list) else [node] if node.size else []

    def held(self) -> int:
        return sum(box.size for box in self._boxes(self.root))

    def spill(self, everything: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Once the trie is full, take out subtrees, the largest first, until half the room is free."""
        left = self.held()
        if not everything:
            if left > self.most:
                for box in self._boxes(self.root):
                    box.merged()
                left = self.held()
            if left <= self.most * 3 // 4:
                return
        size = [sum(b.size for b in self._boxes(node)) for node in self.root]
        for i in sorted(range(len(size)), key=lambda i: -size[i]):
            if not everything and left * 2 <= self.most:
                break
            left -= size[i]
            for box in self._boxes(self.root[i]):
                yield box.merged()
            self.root[i] = Container()


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_ids(batch: pa.RecordBatch):
    """For every word: its bytes' start and end, its row, its piece of text between cuts, and an id
    that stands for language and word. A-Z count as a-z."""
    data, offsets = byte_view(batch.column(1))
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, none, none, np.zeros(0, np.uint64)
    apart = _BLANK[data] | _CUT[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~apart & (np.concatenate(([True], apart[:-1])) | edge[:-1]))
    ends = np.flatnonzero(~apart & (np.concatenate((apart[1:], [True])) | edge[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(_CUT[data])[starts] + row
    langs = batch.column(0).dictionary_encode()
    known = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8]) for x in langs.dictionary.to_pylist()], np.uint64)
    ids = mix(span_hashes(rolling_sums(data, fold=True), starts, ends) ^ known[langs.indices.to_numpy()][row])
    return data, starts, ends, row, piece, ids


def _count(docs: DataFrame, sizes: range, known: tuple = (), texts: bool = False, most: int = MOST) -> DataFrame:
    """Count the phrases of the given sizes all of whose parts are in the bit fields ``known`` (of
    words, pairs and so on): by hash (key, n), or as text (lang, phrase, words, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def rows(run, names):
        keys, counts, ids = run
        if not texts:
            return pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(64 - SENT)).view(np.int64)), pa.array(counts)], ["key", "n"])
        words = [[names[w] for w in row] for row in ids.tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _ in words[0]], pa.string()),
             pa.array([" ".join(p) for p in zip(*([w for _, w in row] for row in words), strict=True)], pa.string()),
             pa.array(np.full(len(keys), len(ids), np.int32)), pa.array(counts)], ["lang", "phrase", "words", "n"])

    def run(batches: Iterator[pa.RecordBatch]):
        known, names = shared.value, {}
        tries = {size: HatTrie(size, most=most) for size in sizes}
        for batch in slices(batches):
            data, starts, ends, row, piece, ids = _word_ids(batch)
            apart = np.cumsum(np.concatenate(([0], piece[1:] != piece[:-1]))) if len(ids) else piece
            fields = [~_has(bits, gram_hashes(ids, n)) for n, bits in enumerate(known, 1)]
            rare = [np.concatenate(([0], np.cumsum(out))) for out in fields]
            for size, trie in tries.items():
                m = max(len(ids) - size + 1, 0)
                good = apart[size - 1:] == apart[:m]
                for n, out in enumerate(rare[:size], 1):
                    good &= out[size - n + 1:][:m] == out[:m]
                at = np.flatnonzero(good)
                if texts and size == 1:
                    _, first = np.unique(ids[at], return_index=True)
                    first, langs = at[first], batch.column(0)
                    for i, a, b, r in zip(*(x[first].tolist() for x in (ids, starts, ends, row)), strict=True):
                        if i not in names:
                            names[i] = langs[r].as_py(), data[a:b].tobytes().lower().decode()
                trie.add(gram_hashes(ids, size)[at], np.ones(len(at), np.int64), np.stack([ids[at + j] for j in range(size)]))
                for spilled in trie.spill():
                    yield rows(spilled, names)
        for trie in tries.values():
            for spilled in trie.spill(everything=True):
                yield rows(spilled, names)

    return in_arrow(docs, run, "lang string, phrase string, words int, n long" if texts else "key long, n long")


def _frequent(counted: DataFrame, least: int) -> np.ndarray:
    """A bit for every hash that occurs ``least`` times or more; at most 2**(BITS - 6) rows."""
    at = F.shiftright("key", SENT - BITS)
    rows = (counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.shiftright(at, 6).alias("at"), (at % 64).cast("int").alias("bit"))
            .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _n_words(docs: DataFrame) -> DataFrame:
    """Words of each language."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            row = _word_ids(batch)[3]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(row, minlength=batch.num_rows))], ["lang", "n"])
    return in_arrow(docs, run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, most: int = MOST) -> DataFrame:
    """Words, and phrases up to five words within pieces of text, that occur ``least`` times or more
    in a language: (lang, phrase, words, n). ``docs`` has ``lang`` and ``text``."""
    known = ()
    for size in range(1, LONGEST + 1):
        known += (_frequent(_count(docs, range(size, size + 1), known, most=most), least),)
    counted = _count(docs, range(1, LONGEST + 1), known, texts=True, most=most)
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, most: int = MOST) -> DataFrame:
    """The ``top`` phrases of each language by how far their count ``a`` exceeds what the counts
    ``l`` and ``r`` of their two parts suggest: floor(1000 a n / (l r)), at the cut where that is
    lowest, ``n`` being all words of the language. A phrase that occurs as often within a longer
    one gives way to it."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    found = stored(frequent_phrases(docs, least, most), "phrases")

    def part(start, length):
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    cuts = found.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "words", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(F.broadcast(_n_words(docs)), "lang")  # a row for each language
    exact = {c: f"cast({c} as decimal(15, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("at")
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "at.l", "at.r", "at.n", "at.score")

    # a part that is as frequent as a phrase one word longer always lies in it
    inside = found.where("words > 2").select("lang", F.col("n").alias("a"), F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")).distinct()
    scored = scored.join(inside, ["lang", "phrase", "a"], "left_anti")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for group in (["lang", "salt"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    return salted.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
