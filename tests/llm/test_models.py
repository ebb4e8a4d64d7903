"""Models, search and sharding: held-out accuracy, plain versions and size limits."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import context_tree, nearest, sharding, toxicity


@pytest.fixture(scope="module")
def draw():
    return random.Random(5)


def test_toxic_documents_held_out(spark, draw):
    mean = ["grumbler", "blockhead", "rotter"]  # stand in for insults
    docs = []
    for i in range(900):
        words = [f"w{draw.randrange(600)}" for _ in range(draw.randrange(5, 80))]
        if toxic := i % 4 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(mean) + draw.choice(["", "s", "ish"]))
        docs.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 600"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(table, model).where("doc_id >= 600").collect()}
    assert sum(found[i] == bool(t) for i, _, t in docs[600:]) >= 285
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (2, "", "en")], "doc_id long, text string, lang string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.without_toxic(odd, model).count() == 3
    assert toxicity.score(odd, toxicity.fit(table, table.limit(0))).count() == 3


def test_thresholds_come_from_all_labels_that_were_not_trained_on(spark, draw, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 200)
    docs = [(i, " ".join([f"w{draw.randrange(50)}" for _ in range(9)] + ["blockhead"] * (i % 4 == 0)), "en", int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, toxic int")
    # a fifth of the sample has some ten toxic texts, too few for a threshold
    assert "en" in toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic")).thresholds


def test_scores_of_texts(spark, draw):
    words = ["alpha", "beta", "gamma", "delta"]
    # each word tells the next, which single-word counts can't know
    docs = [(i, " ".join(words[(i + k) % 4] for k in range(draw.randrange(1, 30)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "Alpha  unseen")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = context_tree.fit(table.where("doc_id < 60"))
    tokens = {i: (t or "").lower().split() + [None] for i, t in docs}
    counts = Counter(w for i, ws in tokens.items() if i < 60 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in context_tree.score(table, model).collect()}
    for i, ws in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(ws), sum(w in counts for w in ws))
    assert sum(rows[i].score for i in range(60, 80)) > sum(rows[i].base_score for i in range(60, 80))
    nothing = context_tree.fit(table.limit(0))
    assert all(np.isfinite(r.score) for r in context_tree.score(table, nothing).collect())


def test_scores_do_not_depend_on_the_size_of_the_table(spark, draw):
    docs = [(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(30))) for i in range(40)] + [(40, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    small, large = ({r.doc_id: r.score for r in context_tree.score(table, context_tree.fit(table.where("doc_id < 30"), frequent)).collect()}
                    for frequent in (10, 1 << 21))
    assert small == pytest.approx(large, rel=1e-5)


def plain_tree_score(training, text):
    """Context-tree weighting by its definition: a dictionary of nodes, weighted from the longest contexts up."""
    def steps(text):
        data = bytes([context_tree.END] * context_tree.DEPTH) + b"".join(w.encode() + b" " for w in text.lower().split()) + bytes([context_tree.END])
        for i in range(context_tree.DEPTH, len(data)):
            for bit in range(8):
                yield data[i - context_tree.DEPTH:i], (1 << bit) | data[i] >> (8 - bit), data[i] >> (7 - bit) & 1

    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for context, node, bit in (x for t in training for x in steps(t)):
        for depth in range(context_tree.DEPTH + 1):
            counts[context[len(context) - depth:], node][bit] += 1
            if depth:
                longer[context[len(context) - depth + 1:], node].add(context[len(context) - depth:])

    def alone(context, node):
        zeros, ones = counts[context, node]
        return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - log(pi) - lgamma(zeros + ones + 1)

    @cache
    def coded(context, node):
        if len(context) == context_tree.DEPTH:
            return alone(context, node)
        return log(0.5) + float(np.logaddexp(alone(context, node), sum(coded(c, node) for c in longer[context, node])))

    total = 0.0
    for context, node, bit in steps(text):
        chance, deepest = 0.5, True
        for depth in range(context_tree.DEPTH, -1, -1):
            here = context[len(context) - depth:]
            if (here, node) in counts:
                zeros, ones = counts[here, node]
                weight = 1 if deepest else exp(log(0.5) + alone(here, node) - coded(here, node))
                chance = weight * (ones + 0.5) / (zeros + ones + 1) + (1 - weight) * chance
                deepest = False
        total += log10(chance if bit else 1 - chance)
    return total


def test_scores_equal_a_plain_context_tree(spark, draw):
    words = ["tide", "pool", "tidal", "spool", "été", "a"]
    docs = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(1, 25)))) for i in range(30)]
    docs += [(30, "tidy pools, a stool"), (31, ""), (32, None), (33, "\u4e2d zzz"), (33, "tide"), (None, "pool")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("x"))
    training = [t for i, t in docs[:20]]
    for frequent in (0, 50, 1 << 21):
        rows = context_tree.score(table, context_tree.fit(table.where("doc_id < 20"), frequent)).collect()
        want = sorted(plain_tree_score(training, t or "") for _, t in docs)
        assert sorted(r.score for r in rows) == pytest.approx(want, rel=1e-5)
    assert context_tree.score(table.limit(0), context_tree.fit(table)).count() == 0


def test_neighbours_against_all_distances(spark):
    points = np.random.default_rng(3).normal(size=(1500, 16))
    points[200:260] = points[100]
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    rows += [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] + [1.0] * 15), (2400, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        want = sorted((d, i) for i, d in enumerate(far.tolist()) if i != q)[:10]
        hits += len({i for _, i in want} & {i for _, i in found[q]})
    assert set(found) == set(range(0, 1500, 100)) and hits >= 0.9 * 150
    assert [i for _, i in found[100]] == list(range(200, 210))


def test_shards_keep_their_limit(spark):
    docs = spark.range(2000).select(F.when(F.col("id") < 1200, 7).otherwise(F.col("id")).alias("doc_id"),
                                    F.when(F.col("id") > 3, F.lit("é" * 50)).alias("text"), F.lit(1).alias("shard"))
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit("z" * 9000)))
    shards = defaultdict(list)
    for r in sharding.assign_shards(docs, limit=5000).collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == 2001
    for name, rows in shards.items():
        assert sum(r.n_bytes for r in rows) == rows[0].shard_bytes
        assert rows[0].shard_bytes <= 5000 or len(rows) == 1 and name.endswith("+")
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_and_column(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a" * 60, 7), (2, None, 8), (None, "b" * 60, 9)], "doc_id long, text string, shard int")
    sharding.write_shards(docs, str(tmp_path / "shards"), limit=100)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.shard for r in written.collect()) == [7, 8, 9]
    assert written.select("shard_").distinct().count() == 2
