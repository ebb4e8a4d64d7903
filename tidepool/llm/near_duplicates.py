"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of distinct n-word shingles overlap by at least a given
percentage of their union. The join never compares all pairs:

1. **Rare-first prefixes.** Shingles are ordered by how often the corpus has them (a count
   table of fixed size, summed over all documents). Two similar sets must share one of
   their few rarest shingles, so only those are joined.
2. **Filters.** Sets that meet in a shingle stay candidates only if their lengths, the
   positions of the shingle and their bit signatures allow the overlap. The signature
   keeps, for each of 1,024 parts of the shingle space, whether the set has an odd number
   of shingles there; the parts that differ bound the sets' difference from below. This is
   the suffix filter with fixed parts. No filter drops a true link.
   Before that, a shingle drops the sets that have no other of similar length beside them.
3. **Verification.** A longer signature, with a part for each shingle of the set, rules out
   nearly all other pairs of long texts. Then the whole sets of a candidate pair are intersected,
   once per pair.

Documents with equal sets are one set from the start. Large groups of near copies are
joined through a spanning forest: the first pass verifies only enough pairs to connect each
group, the second one all remaining candidate pairs between different components. So each
link either was verified or lies within one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.stages import components, in_arrow, stored, whole_groups
from tidepool.llm.text_arrays import shingle_sets, slices

COUNT_SLOTS = 1 << 18      # size of the table of shingle counts
COUNT_PARTS = 64           # parts in which it is summed
BLOCK_ROWS = 2048          # sets that one shingle brings together in one task at a time
SIGNATURE_BITS = 1024
BITMAP_BITS = 1 << 25      # marks the documents whose whole sets are compared (4 MB)
SMALL = 8                  # groups up to this size are compared by array shifts


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def gram_counts(docs: DataFrame, n_words: int) -> np.ndarray:
    """How many documents have a shingle of each slot. All documents count; the table has a
    fixed size (2 MB), so it can be sent to every task."""
    def count(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in slices(batches):
            sets = shingle_sets(batch.column(0), n_words)
            total += np.bincount(_slots(np.concatenate(sets)), minlength=COUNT_SLOTS)
        if total.any():
            parts = total.reshape(COUNT_PARTS, -1)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(COUNT_PARTS), pa.int32()),
                                              "counts": [x.tobytes() for x in parts]})

    def add(batches: Iterator[pa.RecordBatch]):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(total, pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    schema = "part int, counts binary"
    summed = in_arrow(in_arrow(docs.select("text"), count, schema).repartition(COUNT_PARTS, "part"), add, schema)
    result = np.zeros((COUNT_PARTS, COUNT_SLOTS // COUNT_PARTS), np.int64)
    for part, counts in summed.collect():
        result[part] = np.frombuffer(counts, np.int64)
    return result.ravel()


def _set_key(grams: np.ndarray) -> bytes:
    return np.array([np.bitwise_xor.reduce(grams), (grams * (grams >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)]).tobytes()


def _outline(grams: np.ndarray) -> bytes:
    """Whether the set has an odd number of shingles in each part of the shingle space. There are
    at least as many parts as shingles, so the outlines of unlike sets differ widely."""
    parts = max(1 << (len(grams) - 1).bit_length(), 8)
    odd = np.bincount((grams & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def outlines_apart(x: bytes, y: bytes) -> int:
    """In how many parts two outlines differ: at most as many as shingles are in only one set.
    Two halves of the longer outline together are one of half its length."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def describe_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: its id, set size, set key (equal for equal sets; null if empty), bit
    signature, outline, and prefix: its rarest shingles, rarest first."""
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, n_words))

    def describe(batches: Iterator[pa.RecordBatch]):
        frequency = counts.value
        for batch in slices(batches):
            sizes, keys, signatures, outlines, prefixes = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), n_words):
                n = len(grams)
                sizes.append(n)
                if not n:
                    keys.append(None), signatures.append(None), outlines.append(None), prefixes.append(None)
                    continue
                keys.append(_set_key(grams))
                odd = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
                signatures.append(np.packbits(odd.astype(bool)).tobytes())
                outlines.append(_outline(grams))
                kept = n - -(-percent * n // 100) + 1
                rank = frequency[_slots(grams)]
                if kept < n:  # grams are sorted, so a stable sort orders ties by hash
                    prefixes.append(grams[np.argsort(rank, kind="stable")[:kept]].view(np.int64))
                else:
                    prefixes.append(grams[np.argsort(rank, kind="stable")].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(outlines, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature", "outline", "prefix"])

    return in_arrow(docs.select("doc_id", "text"), describe,
                    "doc_id long, n_shingles long, set_key binary, signature binary, outline binary, prefix array<long>")


def _candidates(table: pa.Table, percent: int):
    """A test of whether rows i and j (arrays) of a shingle's sets may be similar."""
    size = table.column("n_shingles").to_numpy()
    place = table.column("place").to_numpy().astype(np.int64)
    bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(size), -1)

    def may_link(i, j):
        both = size[i] + size[j]
        shared = -(-percent * both // (100 + percent))
        fits = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
        fits &= np.minimum(size[i] - place[i], size[j] - place[j]) >= shared
        at = np.flatnonzero(fits)
        pick = (lambda x: x[at] if np.ndim(x) else x)
        apart = np.bitwise_count(bits[pick(i)] ^ bits[pick(j)]).sum(axis=-1, dtype=np.int64)
        fits[at] = apart <= both[at] - 2 * shared[at]
        return fits

    return may_link


def _pairs(table: pa.Table, starts: np.ndarray, percent: int, label: np.ndarray, spanning: bool):
    """Candidate pairs (i, j) of rows within each group whose labels differ, and which rows
    have any candidate. ``spanning``: of large groups only pairs that connect them."""
    may_link = _candidates(table, percent)
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    length = np.diff(starts)[group]
    left, right = [], []
    alive = np.zeros(table.num_rows, bool)
    for step in range(1, SMALL):
        i = np.flatnonzero((group[step:] == group[:-step]) & (length[step:] <= SMALL))
        i = i[label[i] != label[i + step]]
        i = i[may_link(i, i + step)] if len(i) else i
        left.append(i)
        right.append(i + step)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a <= SMALL:
            continue
        joined = label[a:b].copy()
        for i in range(a + 1, b):
            j = a + np.flatnonzero(joined[:i - a] != joined[i - a])
            j = j[may_link(i, j)] if len(j) else j
            if not len(j):
                continue
            if spanning:
                alive[i] = alive[j] = True
                trees, first = np.unique(joined[j - a], return_index=True)
                j = j[first]
                joined[np.isin(joined, trees)] = joined[i - a]
            left.append(np.full(len(j), i))
            right.append(j)
    left, right = np.concatenate(left), np.concatenate(right)
    alive[left] = alive[right] = True
    return left, right, alive


def _connect(percent: int):
    """First pass over the sets of each shingle: edges of a spanning forest of the candidate
    pairs, and the rows that the second pass still needs (those with ``token``)."""
    def run(batches: Iterator[pa.RecordBatch]):
        for table, starts in whole_groups(batches, ["token", "block"]):
            i, j, alive = _pairs(table, starts, percent, np.arange(table.num_rows), True)
            keys = table.column("set_key")
            none = pa.nulls(len(i), pa.int64())
            yield from pa.table({"token": none, "a": keys.take(pa.array(i)), "b": keys.take(pa.array(j)),
                                 "n_shingles": none, "place": none.cast(pa.int32())}).to_batches()
            kept = table.filter(pa.array(alive | (table.column("blocks").to_numpy() > 1)))
            yield from pa.table({"token": kept["token"], "a": kept["set_key"], "b": pa.nulls(kept.num_rows, pa.binary()),
                                 "n_shingles": kept["n_shingles"], "place": kept["place"]}).to_batches()
    return run


def _compare_rest(percent: int):
    """Second pass: every candidate pair whose sets lie in different components."""
    def run(batches: Iterator[pa.RecordBatch]):
        for table, starts in whole_groups(batches, ["token", "tile"]):
            label = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
            i, j, _ = _pairs(table, starts, percent, label, False)
            keys = table.column("set_key")
            yield from pa.table({"a": keys.take(pa.array(i)), "b": keys.take(pa.array(j))}).to_batches()
    return run


def _slot():
    return F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))


def _bitmap(slots: DataFrame) -> np.ndarray:
    """A bit for each slot in use, in a table of fixed size. It spares most documents that are
    not asked for from being read on; one that passes by chance does no harm."""
    parts = (slots.groupBy(F.expr("slot div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.expr("slot % 32768")).alias("bits")))
    result = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for part, bits in parts.collect():
        result[part] = np.frombuffer(bits, np.uint8)
    return result.ravel()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose whole sets are similar enough."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    one, other = (sets.select(F.col("set_key").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("outline").alias(f"outline_{k}"))
                  for k in ("a", "b"))

    def may_be_similar(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                shared = -(-percent * (n + m) // (100 + percent))
                keep.append(outlines_apart(x, y) <= n + m - 2 * shared)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(in_arrow(pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", "outline_a", "outline_b"),
                            may_be_similar, "a binary, b binary"), "likely-pairs")
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
              .join(sets, "set_key").select(_slot().alias("slot")))
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def whole_sets(batches: Iterator[pa.RecordBatch]):
        bits = shared.value
        for batch in batches:
            slot = batch.column(0).to_numpy()
            for part in slices([batch.filter(pa.array(bits[slot >> 3] >> (slot & 7) & 1).cast(pa.bool_()))]):
                grams = [x for x in shingle_sets(part.column(1), n_words) if len(x)]
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(x) for x in grams], pa.binary()),
                                                  pa.array([x.tobytes() for x in grams], pa.binary())], ["set_key", "grams"])

    def similar(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    grams = stored(in_arrow(docs.select(_slot().alias("slot"), "text"), whole_sets, "set_key binary, grams binary"), "grams")
    sides = (pairs.join(grams.select(F.col("set_key").alias("a"), F.col("grams").alias("x")), "a")
             .join(grams.select(F.col("set_key").alias("b"), F.col("grams").alias("y")), "b")
             .select("a", "b", "x", "y"))
    return in_arrow(sides, similar, "a binary, b binary")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by similar texts.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest doc_id it reaches over links, itself included. Other
    columns are ignored. A null, empty or blank text has an empty set and links with
    nothing, also not with another empty text. A text of fewer than ``n_words`` words is
    one shingle, the whole text. Repeated rows link with each other; rows whose doc_id is
    null take part, and pass on no id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(describe_sets(docs, n_words, percent), "sets")
    sets = stored(described.where("set_key is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                       F.first("signature").alias("signature"), F.first("outline").alias("outline"),
                       F.first("prefix").alias("prefix"))
                  .withColumn("set_id", F.monotonically_increasing_id()), "distinct-sets")
    met = _meetings(sets, percent).join(sets.select("set_id", "set_key", "signature"), "set_id")
    first = stored(in_arrow(
        met.repartition("token", "block").sortWithinPartitions("token", "block"),
        _connect(percent), "token long, a binary, b binary, n_shingles long, place int"), "first-pass")
    links = stored(_verified(first.where("token is null").select("a", "b"), sets, docs, n_words, percent), "links")
    joined = stored(components(links), "components")

    rest = (first.where("token is not null").select("token", F.col("a").alias("set_key"), "n_shingles", "place")
            .join(joined.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("component", F.coalesce("component", "set_key")))
    more = _verified(in_arrow(_tiles(rest, sets), _compare_rest(percent), "a binary, b binary"),
                     sets, docs, n_words, percent)
    links = stored(more, "links")
    if not links.isEmpty():
        joined = stored(components(links.unionByName(joined.where("node <> component")
                                                     .select(F.col("node").alias("a"), F.col("component").alias("b")))), "components")

    member = (described.select("doc_id", "n_shingles", "set_key")
              .join(joined.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    smallest = (member.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (member.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of linked documents the one with the smallest doc_id, with all columns;
    of its repeated rows one stays. Rows without a doc_id stay, as nothing stands for them."""
    grouped = near_duplicates(docs, n_words, percent)
    kept = stored(grouped.where("doc_id = component_id").select("doc_id").distinct(), "kept")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """The sets of each prefix shingle, in blocks of bounded size. A set stays if the next
    shorter or longer one there is similar in length; where a shingle has several blocks, all stay.
    Sets go by the number they were stored with, which is shorter than their key."""
    postings = sets.select("set_id", "n_shingles", F.posexplode("prefix").alias("place", "token"))
    crowded = stored(postings.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
                     .select("token", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "crowded-shingles")
    dealt = (postings.join(crowded, "token", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("set_id", "token"), F.col("blocks")).cast("int")))
    by_length = Window.partitionBy("token", "block").orderBy("n_shingles")
    shorter, longer = F.lag("n_shingles").over(by_length), F.lead("n_shingles").over(by_length)
    size = F.col("n_shingles")
    beside = F.coalesce(100 * shorter >= percent * size, F.lit(False)) | F.coalesce(100 * size >= percent * longer, F.lit(False))
    return dealt.withColumn("beside", beside).where("beside or blocks > 1").drop("beside")


def _tiles(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal out the sets of each shingle that has several components, so that each pair of
    different components meets in some tile.

    The largest component of a shingle needs no comparison within itself. Its sets go to
    the tiles of the other sets once for each block of those, and the others meet all
    blocks; with few others that is one copy of each row."""
    sizes = rest.groupBy("token", "component").agg(F.count("*").alias("n"))
    plan = (sizes.groupBy("token").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"),
                                       F.count("*").alias("parts")).where("parts > 1")
            .select("token", F.col("main.component").alias("main"),
                    F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("wide"),
                    F.ceil((F.col("n") - F.col("main.n")) / BLOCK_ROWS).cast("int").alias("high")))
    hashed = F.xxhash64("set_key", "token")
    column = F.pmod(hashed, F.col("wide")).cast("int")
    row = F.pmod(hashed, F.col("high")).cast("int")
    # a tile joins one block of "others" with one block of all sets
    down = F.transform(F.sequence(F.lit(0), F.col("high") - 1), lambda r: r * F.col("wide") + column)
    across = F.transform(F.sequence(F.lit(0), F.col("wide") - 1), lambda c: row * F.col("wide") + c)
    tiles = F.when(F.col("component") == F.col("main"), down).otherwise(F.array_union(down, across))
    dealt = rest.join(plan, "token").select("token", "set_key", "component", "n_shingles", "place", F.explode(tiles).alias("tile"))
    return (dealt.join(sets.select("set_key", "signature"), "set_key")
            .repartition("token", "tile").sortWithinPartitions("token", "tile"))
