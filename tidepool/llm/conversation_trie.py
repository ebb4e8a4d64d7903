"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns (role, text); its members are the conversations that
start with it. Per node the trie tells members, children, leaves below it, and the tokens that
need not be stored or computed again if each shared opening is kept once.

Subtree totals come from a rollup in depth bands. Within a band of ``height`` depths each node adds
its values to its ancestors there. The totals of a band's top nodes are then complete once those of
the band below are, so they go up band by band, a row for each top node. Last, each adds its total
to its ancestors in the band above. With the square root of the depth as height, neither the
rounds nor the rows of a node exceed it.

Turns are told apart by two 64-bit hashes; texts are read once and never exchanged.

Rows: a null role or text counts as empty. Turns are ordered by ``turn``, null first; turns of equal
number, by their hash. Repeated rows are turns of their own. A conversation without turns (listed in
``conversations`` only) belongs to the root. Rows without ``conv_id`` are left out. Without any
conversation there are no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow, stored

NODE = ["depth", "k1", "k2"]
IDS = 12  # the low bits of conversation ids that are listed together


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth, from 0 on: the node (``depth, k1, k2``), the bytes of
    its last text, whether the conversation ends there, and the keys of all nodes above."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("said"), F.col("turn").cast("long"),
                        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(7), text, role).alias("h2"),
                        F.octet_length(text).cast("long").alias("bytes"))
    zero = F.lit(0).cast("long")
    ids = turns.select("conv_id").unionByName(conversations.select("conv_id"))
    roots = ids.select(F.col("conv_id").cast("long"), F.lit(0).alias("said"), F.lit(None).cast("long").alias("turn"),
                                 zero.alias("h1"), zero.alias("h2"), zero.alias("bytes")).distinct()
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "h1", "h2")
    rows = said.unionByName(roots).where("conv_id is not null").withColumn("depth", F.row_number().over(order) - 1)
    for key, part in (("k1", "h1"), ("k2", "h2")):
        # a sum without carry of hashes that hold the place; the root's is zero
        placed = F.when(F.col("depth") > 0, F.xxhash64(part, "depth")).otherwise(0)
        rows = rows.withColumn(part, placed)
        rows = rows.withColumn(key, F.bit_xor(part).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.withColumn("ends", F.lead("depth").over(order).isNull()).select("conv_id", *NODE, "bytes", "ends")


def _with_ancestors(rows: DataFrame, height: int) -> DataFrame:
    """Adds ``above``: the nodes over this one down from the last multiple of ``height`` before it."""
    order = Window.partitionBy("conv_id").orderBy("depth")
    last = F.collect_list(F.struct(*NODE)).over(order.rowsBetween(-height, -1))
    reach = F.pmod(F.col("depth") - 1, F.lit(height)) + 1
    return rows.withColumn("above", F.when(F.col("depth") > 0, F.slice(last, -reach, reach)).otherwise(F.array()))


def _fingerprints(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of conversations that end at a node, ascending and joined by commas. Ids are
    joined in ranges first, and a task hashes the ranges of a node as they pass."""
    ranges = (ends.groupBy(*NODE, F.shiftright("conv_id", IDS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]):
        node, state = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
                if here != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    return in_arrow(ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids"), digest,
                    "depth int, k1 long, k2 long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each: ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (repeated bytes of text below and at the node) and ``ends_sha256`` (of the
    members that end here). ``conversations`` lists all conv_ids, if some have no turns."""
    rows = stored(paths(turns, turns if conversations is None else conversations), "trie-paths")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    height = height or max(4, math.isqrt(deepest) + 1)

    nodes = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                                    F.count_if("ends").alias("n_ends"))
    # the smallest member's own path names the nodes above
    path = _with_ancestors(rows.select("conv_id", *NODE), height).select(F.col("conv_id").alias("member"), F.col("depth").alias("at"), "above")
    nodes = nodes.join(path, (F.col("conv_id") == F.col("member")) & (F.col("depth") == F.col("at"))).drop("member", "at")
    nodes = stored(nodes.select("*", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "trie-nodes")

    values = ["n_leaves", "saved_tokens"]
    top = F.col("depth") % height == 0

    def raised(df, to):
        return df.select(F.explode(to).alias("to"), *values).select("to.*", *values)

    own = nodes.withColumnsRenamed({"leaf": "n_leaves", "saved": "saved_tokens"})
    itself = F.array(F.struct(*NODE))
    within = raised(own, F.when(top, itself).otherwise(F.concat("above", itself)))
    within = stored(within.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values]), "trie-bands")

    # complete the totals of the bands' top nodes, the deepest band first
    tops = stored(within.where(top & (F.col("depth") > 0)).join(nodes.select(*NODE, "above"), NODE), "trie-tops")
    complete, below = [], None
    for depth in range(deepest // height * height, 0, -height):
        here = tops.where(F.col("depth") == depth)
        if below is not None:
            up = raised(below, F.slice("above", 1, 1)).groupBy(*NODE).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
            here = here.join(up, NODE, "left").select(*NODE, "above", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])
        below = stored(here, "trie-totals")
        complete.append(below)
    totals = within
    for band in complete:
        totals = totals.unionByName(raised(band, F.col("above")))

    # everything about a node meets in one exchange
    none = F.lit(None)
    children = nodes.where("depth > 0").select(F.element_at("above", -1).alias("to")).select("to.*", F.lit(1).alias("child"))
    facts = nodes.select(*NODE, "conv_id", "n_convs").unionByName(totals, allowMissingColumns=True).unionByName(
        children, allowMissingColumns=True).unionByName(_fingerprints(rows.where("ends").select("conv_id", *NODE)), allowMissingColumns=True)
    found = facts.groupBy(*NODE).agg(F.max("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"), F.count("child").alias("n_children"),
                                     *[F.sum(v).alias(v) for v in values], F.max("ends_sha256").alias("ends_sha256"))
    parents = nodes.select(*NODE, F.when(F.col("depth") > 0, F.element_at(F.when(F.col("depth") > 0, F.col("above")), -1)).otherwise(none).alias("up"))
    names = nodes.select(F.struct(*NODE).alias("up"), F.col("conv_id").alias("parent_conv_id"))
    parents = parents.join(names, "up", "left").select(*NODE, "parent_conv_id")
    return found.join(parents, NODE).select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
