"""Score texts by a language model of bytes: context-tree weighting.

Each byte is eight binary decisions. For every context of 0 to ``DEPTH`` preceding bytes, the
training texts give the zeros and ones of each decision, and with them the Krichevsky-Trofimov
estimate of the next bit. The weights of all depths follow from how well each context alone
would have coded its own bits against the longer contexts below it, so the mixture is as good as
the best pruning of the tree, up to a small cost.

Spark counts the n-grams (a context and its next byte) of all training texts and brings those
with the same last two bytes of context together. A task then has all longer contexts of these two
bytes and works out their part of the tree from the counts, so no node is ever stored; only the contexts of
one byte and of none, at most 65,535 nodes, are summed over all tasks. The scores of the most frequent
n-grams go to every task that reads texts. Those of all others, unseen ones included, are joined.

Texts are read as their words in lower case with one blank after each, and an end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow, stored, whole_groups
from tidepool.llm.text_arrays import byte_view, slices, word_hashes

DEPTH = 6
HELD = 1 << 20        # distinct n-grams or words that a task gathers before it passes them on
COMMON = 1 << 19      # most words whose counts every task gets; those of rarer words are joined
FREQUENT = 1 << 21    # most n-grams whose scores every task gets
ROWS = 1 << 17        # n-grams that a task works on at once
TOP = 2               # bytes of context that tell which task works out a part of the tree
END = 255             # no byte of UTF-8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_stream(column: pa.Array):
    """Contexts with their next byte, as integers (the next byte lowest, the oldest highest),
    and the text of each. Also the hash and text of each word."""
    data, offsets = byte_view(column)
    starts, ends, owner, hashes = word_hashes(data, offsets)
    n, sizes = len(column), ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    source = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[word]
    length = np.bincount(owner, sizes + 1, n).astype(np.int64) + DEPTH + 1
    first = np.cumsum(length) - length
    stream = np.full(int(length.sum()), 32, np.uint64)
    stream[np.arange(len(word)) + word + owner[word] * (DEPTH + 1) + DEPTH] = _LOWER[data[source]]
    stream[first + length - 1] = END
    for k in range(DEPTH):
        stream[first + k] = END
    grams = np.zeros(len(stream), np.uint64)
    for k in range(DEPTH + 1):
        grams[k:] |= stream[:len(stream) - k] << np.uint64(8 * k)
    scored = np.ones(len(stream), bool)
    for k in range(DEPTH):
        scored[first + k] = False
    return grams[scored], np.repeat(np.arange(n), length - DEPTH), hashes, owner


def _counted(batches: Iterator[pa.RecordBatch]):
    """Counts of n-grams and of words (``word`` tells them apart), merged within the task."""
    held: dict[bool, list] = {False: [], True: []}

    def merge(parts):
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

    def out(word):
        keys, counts = merge(held[word])
        held[word] = []
        for a in range(0, len(keys), 1 << 16):
            part = keys[a:a + (1 << 16)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), word)), pa.array(part), pa.array(counts[a:a + (1 << 16)])],
                                             ["word", "key", "n"])

    for batch in slices(batches):
        grams, _, words, _ = byte_stream(batch.column(0))
        for word, keys in ((False, grams), (True, words)):
            held[word].append(np.unique(keys, return_counts=True))
            if sum(len(k) for k, _ in held[word]) > HELD:
                held[word] = [merge(held[word])]
                if len(held[word][0][0]) > HELD // 2:
                    yield from out(word)
    for word in held:
        if held[word]:
            yield from out(word)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 7."""
    z, product = x + 7, x.copy()
    for k in range(1, 7):
        product *= x + k
    return (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z) - np.log(product)


def _weighted(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
    """The estimate of a 1 at each node, the weight of this depth against the deeper ones, and
    the log probability that the subtree gives its own bits. ``deeper`` is the latter, summed
    over the contexts that are one byte longer."""
    one = (ones + 0.5) / (zeros + ones + 1)
    alone = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)
    if deeper is None:
        return one, np.ones(len(one)), alone
    coded = np.logaddexp(alone, deeper) + np.log(0.5)
    return one, np.minimum(np.exp(alone + np.log(0.5) - coded), 1), coded


class _Subtree:
    """The n-grams of some contexts of ``TOP`` bytes, with all that are longer."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, places = np.unique(keys, return_inverse=True)
        rows = self.keys & np.uint64(255)
        for d in range(1, DEPTH + 1):  # the latest byte of context comes first, the next byte last
            rows |= (self.keys >> np.uint64(8 * d) & np.uint64(255)) << np.uint64(8 * (DEPTH - d + 1))
        # per length of context, the longest first: contexts with their next bytes, how often each
        # occurs, and where the rows of the length before are among them
        self.levels = []
        n = np.bincount(places, counts, len(rows))
        for _ in range(DEPTH, TOP - 1, -1):
            rows, up = np.unique(rows, return_inverse=True)
            n = np.bincount(up, n, len(rows))
            self.levels.append((rows, n, up))
            rows = rows >> np.uint64(16) << np.uint64(8) | rows & np.uint64(255)

    def nodes(self, bit: int):
        """Per length of context, for one bit of the next byte: each n-gram's node, then for the nodes their
        first row, zeros, ones, estimate, weight and log probability."""
        at, before = np.arange(len(self.keys)), None
        for rows, n, up in self.levels:
            bits = rows >> np.uint64(8 - bit)
            new = np.concatenate(([True], bits[1:] != bits[:-1]))
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            is_one = (rows >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            ones = np.bincount(node, np.where(is_one, n, 0), len(first))
            zeros = np.bincount(node, np.where(is_one, 0, n), len(first))
            deeper = None if before is None else np.bincount(node[up[before[0]]], before[1], len(first))
            one, own, coded = _weighted(zeros, ones, deeper)
            at, before = up[at], (first, coded)
            yield node[at], rows[first], zeros, ones, one, own, coded


def _subtrees(counts: DataFrame) -> DataFrame:
    """N-grams (key, n) with those of the same last bytes of context in one task, in a row."""
    part = F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * TOP) - 1)
    return counts.select(part.alias("part"), "key", "n").repartition("part").sortWithinPartitions("part")


def _top_sums(batches: Iterator[pa.RecordBatch]):
    """Zeros, ones and log probabilities below, for each node whose context is one byte."""
    sums = np.zeros((3, 1 << 16))
    for table, _ in whole_groups(batches, ["part"], ROWS):
        tree = _Subtree(table.column(1).to_numpy().view(np.uint64), table.column(2).to_numpy())
        for bit in range(8):
            *_, (_, rows, zeros, ones, _, _, coded) = tree.nodes(bit)
            latest = (rows >> np.uint64(8 * TOP)).astype(np.int64)
            node = latest << 8 | 1 << bit | (rows & np.uint64(255)).astype(np.int64) >> (8 - bit)
            for total, values in zip(sums, (zeros, ones, coded), strict=True):
                total += np.bincount(node, values, 1 << 16)
    node = np.flatnonzero(sums[0] + sums[1])
    yield pa.RecordBatch.from_arrays([pa.array(node), *(pa.array(x[node]) for x in sums)], ["node", "zeros", "ones", "deeper"])


@dataclass
class Model:
    top: np.ndarray        # estimate, weight and count of the nodes: a row per byte of context, the last for none
    grams: np.ndarray      # frequent n-grams, sorted, and their scores
    scores: np.ndarray
    words: np.ndarray      # common words, sorted, and their counts
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int
    rarer: DataFrame | None = None
    tree: DataFrame | None = None   # all n-grams and their counts


def _gram_scores(counts: DataFrame, top: np.ndarray) -> DataFrame:
    """log10 probability of the last byte of each n-gram after the bytes before it, as (key, gram_score).
    An n-gram with n = 0 gets its score from the contexts that training texts have."""
    shared = counts.sparkSession.sparkContext.broadcast(top)

    def run(batches: Iterator[pa.RecordBatch]):
        for table, _ in whole_groups(batches, ["part"], ROWS):
            tree = _Subtree(table.column(1).to_numpy().view(np.uint64), table.column(2).to_numpy())
            byte = (tree.keys & np.uint64(255)).astype(np.int64)
            latest = (tree.keys >> np.uint64(8) & np.uint64(255)).astype(np.int64)
            total = np.zeros(len(byte))
            for bit in range(8):
                chance, seen = np.full(len(byte), 0.5), np.zeros(len(byte), bool)
                below = ((one[node], own[node], (zeros + ones)[node]) for node, _, zeros, ones, one, own, _ in tree.nodes(bit))
                node = 1 << bit | byte >> (8 - bit)
                for one, own, n in (*below, shared.value[:, latest, node], shared.value[:, 256, node]):
                    own = np.where(seen, own, 1)
                    chance = np.where(n > 0, own * one + (1 - own) * chance, chance)
                    seen |= n > 0
                chance = np.clip(chance, 1e-7, 1 - 1e-7)
                total += np.log10(np.where(byte >> (7 - bit) & 1 == 1, chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([pa.array(tree.keys.view(np.int64)), pa.array(total.astype(np.float32))], ["key", "gram_score"])

    return in_arrow(_subtrees(counts), run, "key long, gram_score float")


def _most_frequent(counts: DataFrame, room: int) -> float:
    """The least size (four steps for each doubling of n) at which all rows of that size or more fit into ``room``."""
    least = float("inf")
    for step, count in counts.groupBy(_size().alias("size")).count().orderBy(F.desc("size")).collect():
        if count > room:
            break
        room, least = room - count, step
    return least


def _size() -> Column:
    return F.floor(F.log2("n") * 4)


def fit(docs: DataFrame, frequent: int = FREQUENT) -> Model:
    """Learn from the whole texts of all rows. Every task that scores gets the scores of at most ``frequent`` n-grams."""
    counted = stored(in_arrow(docs.select(F.col("text").cast("string")), _counted, "word boolean, key long, n long")
                     .groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")
    grams, words = (counted.where(kind).select("key", "n") for kind in ("not word", "word"))
    sums = (in_arrow(_subtrees(grams), _top_sums, "node long, zeros double, ones double, deeper double")
            .groupBy("node").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "deeper"))).toArrow())
    level = np.zeros((3, 1 << 16))
    level[:, sums.column(0).to_numpy()] = [sums.column(k).to_numpy() for k in (1, 2, 3)]
    one, own, coded = _weighted(*level)
    zeros, ones, deeper = (x.reshape(256, 256).sum(0) for x in (level[0], level[1], coded))
    root = _weighted(zeros, ones, deeper)
    top = np.stack([np.concatenate((x, y)).reshape(257, 256)
                    for x, y in ((one, root[0]), (own, root[1]), (level[0] + level[1], zeros + ones))])

    least = _most_frequent(grams, frequent)
    kept = grams.where(_size() >= least).select("key")
    scored = _gram_scores(grams, top).join(kept, "key", "left_semi").toArrow()
    keys = scored.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = docs.count()
    least = _most_frequent(words, COMMON)
    common = words.where(_size() >= least).toArrow()
    word_keys = common.column(0).to_numpy().view(np.uint64)
    by_word = np.argsort(word_keys)
    return Model(top, keys[order], scored.column(1).to_numpy()[order], word_keys[by_word], common.column(1).to_numpy()[by_word],
                 total + texts, distinct + (texts > 0), texts, words.where(_size() < least), grams)


def _found(sorted_keys: np.ndarray, keys: np.ndarray):
    """Where keys are among sorted ones, and whether they are there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of each row.

    Returns one row per input row: ``doc_id``, ``score`` (log10 probability of the text),
    ``n_bytes`` (bytes scored, the end mark included), ``n_tokens`` (words and one end), ``n_known`` (those that
    training texts have) and ``base_score``, the log10 probability by single-word counts with half a
    count added to each. A null or empty text is an end alone. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, rarer=None, tree=None))
    whole = model.tokens + 0.5 * (model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]):
        fitted = shared.value
        for batch in slices(batches):
            n = batch.num_rows
            grams, text, words, owner = byte_stream(batch.column(1))
            keys, inverse = np.unique(grams, return_inverse=True)
            at, frequent = _found(fitted.grams, keys)
            open_ones = ~frequent[inverse]
            scores = fitted.scores[at].astype(np.float64)[inverse] if len(fitted.scores) else np.zeros(len(grams))
            grams, their_text = grams[open_ones].view(np.int64), text[open_ones]
            scores = np.bincount(text, np.where(open_ones, 0, scores), n)
            gram_ends = np.concatenate(([0], np.cumsum(np.bincount(their_text, minlength=n)))).astype(np.int32)
            keys, inverse = np.unique(words, return_inverse=True)
            at, common = _found(fitted.words, keys)
            count = np.where(common, fitted.counts[at], 0) if len(fitted.words) else np.zeros(len(keys))
            known = common[inverse]
            base = np.bincount(owner[known], np.log10((count + 0.5) / whole)[inverse][known], n)
            tokens = np.bincount(owner, minlength=n) + 1
            rare = words[~known].view(np.int64)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner[~known], minlength=n)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(np.bincount(text, minlength=n)), pa.array(tokens),
                 pa.array(np.bincount(owner[known], minlength=n) + (fitted.texts > 0)), pa.array(base + np.log10((fitted.texts + 0.5) / whole)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)), pa.ListArray.from_arrays(pa.array(gram_ends), pa.array(grams))],
                ["doc_id", "score", "n_bytes", "n_tokens", "n_known", "base_score", "rare", "grams"])

    scored = stored(in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                             "doc_id long, score double, n_bytes long, n_tokens long, n_known long, base_score double, rare array<long>, grams array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("key", "row").agg(F.count("*").alias("times"))
    count = F.coalesce("n", F.lit(0))
    more = (rare.join(model.rarer, "key", "left").groupBy("row")
            .agg(F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("known"),
                 F.sum(F.col("times") * F.log10((count + 0.5) / F.lit(whole))).alias("base")))
    grams = scored.select("row", F.explode("grams").alias("key")).groupBy("key", "row").agg(F.count("*").alias("times"))
    wanted = grams.select("key").distinct().select("key", F.lit(0).cast("long").alias("n"))
    missing = (grams.join(_gram_scores(model.tree.unionByName(wanted), model.top), "key").groupBy("row")
               .agg(F.sum(F.col("times") * F.col("gram_score")).alias("missing")))
    return scored.join(more, "row", "left").join(missing, "row", "left").select(
        "doc_id", (F.col("score") + F.coalesce("missing", F.lit(0.0))).alias("score"), "n_bytes", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"))
