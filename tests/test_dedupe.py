import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import at, impressions, kept_seqs, model_dedupe
from tidepool.operators.dedupe import dedupe, dedupe_state, ttl_micros
from tidepool.sources.tables import DEDUPE_STATE_SCHEMA


def times_kept(spark, rows, **kw):
    out = dedupe(impressions(spark, rows), "tweet_id", 1000, **kw)
    return sorted((r.tweet_id, r.ts) for r in out.collect())


def test_chain_keeps_every_other(spark):
    rows = [(1, ms, i) for i, ms in enumerate([0, 600, 1200, 1800, 2400])]
    assert times_kept(spark, rows) == [(1, at(0)), (1, at(1200)), (1, at(2400))]


def test_bucket_edge_is_not_a_window(spark):
    assert times_kept(spark, [(1, 900, 1), (1, 1100, 2)]) == [(1, at(900))]


def test_gap_of_exactly_ttl_keeps(spark):
    assert times_kept(spark, [(1, 0, 1), (1, 999, 2), (1, 1000, 3)]) == [(1, at(0)), (1, at(1000))]


def test_keys_are_independent(spark):
    got = times_kept(spark, [(1, 0, 1), (2, 1, 2), (1, 2, 3), (2, 3, 4)])
    assert got == [(1, at(0)), (2, at(1))]


def test_tie_keeps_lower_seq(spark):
    out = dedupe(impressions(spark, [(1, 0, 7), (1, 0, 3)]), "tweet_id", 1000)
    assert kept_seqs(out) == [3]


def test_copies_count_once_and_null_key_is_a_group(spark):
    rows = [(None, 0, 1), (None, 0, 1), (None, 500, 2), (None, 1500, 3), (5, 10, 4), (5, 10, 4)]
    out = dedupe(impressions(spark, rows), "tweet_id", 1000)
    assert kept_seqs(out) == [1, 3, 4]


def test_columns_unchanged(spark):
    df = impressions(spark, [(1, 0, 1), (1, 2000, 2)])
    out = dedupe(df, "tweet_id", 1000)
    assert out.schema == df.schema
    assert sorted(out.collect()) == sorted(df.collect())


def test_zero_ttl_keeps_all_and_negative_raises(spark):
    df = impressions(spark, [(1, 0, 1), (1, 0, 2), (1, 1, 3), (1, 1, 3)])
    assert kept_seqs(dedupe(df, "tweet_id", 0)) == [1, 2, 3]
    with pytest.raises(ValueError):
        dedupe(df, "tweet_id", -1)


def test_ttl_units():
    assert ttl_micros(1000) == 1_000_000
    assert ttl_micros(dt.timedelta(hours=7)) == 7 * 3600 * 1_000_000


def test_warm_start_from_saved_state(spark):
    rows = [(2, 1600, 1), (2, 1900, 2), (2, 2500, 3)]
    state = spark.createDataFrame([(2, at(800))], DEDUPE_STATE_SCHEMA)
    assert kept_seqs(dedupe(impressions(spark, rows), "tweet_id", 1000,
                            initial_state=state)) == [2]
    keys_only = spark.createDataFrame([(2, None)], DEDUPE_STATE_SCHEMA)
    out = dedupe(impressions(spark, rows), "tweet_id", 1000, initial_state=keys_only,
                 restored_at=at(1500))
    assert kept_seqs(out) == [3]


def test_snapshot_exports_only_live_keys(spark):
    kept = impressions(spark, [(1, 0, 1), (2, 800, 2), (3, 500, 3)])
    snap = dedupe_state(kept, "tweet_id", 1000, at(1500))
    assert [(r.tweet_id, r.last_kept) for r in snap.collect()] == [(2, at(800))]


def test_restart_equals_unbroken_run(spark):
    rows = [(1, ms, i) for i, ms in enumerate([0, 600, 1200, 1800, 2400])]
    first = dedupe(impressions(spark, rows[:3]), "tweet_id", 1000)
    state = dedupe_state(first, "tweet_id", 1000, at(1200))
    second = dedupe(impressions(spark, rows[3:]), "tweet_id", 1000, initial_state=state)
    assert kept_seqs(first) + kept_seqs(second) == [0, 2, 4]


def test_hot_key_chunks_match_unsplit(spark):
    # one unbroken hot key (a row every 500 ms) plus bursts, split into small chunks
    rows = [(1, i * 500, i) for i in range(400)]
    rows += [(2, 10_000 + (i % 7) * 130 + (i // 7) * 900, 1000 + i) for i in range(300)]
    rows += [(None, i * 333, 5000 + i) for i in range(100)]
    df = impressions(spark, rows)
    want = model_dedupe(rows, 1000)
    for chunk in (10, 37, 1000):
        for fold in (1, 3, 1024):
            got = dedupe(df, "tweet_id", 1000, chunk_rows=chunk, fold_group=fold)
            assert kept_seqs(got) == want


def test_hot_key_chunks_with_restored_state(spark):
    rows = [(1, 200 + i * 450, i) for i in range(300)]
    state = spark.createDataFrame([(1, at(0))], DEDUPE_STATE_SCHEMA)
    want = model_dedupe(rows, 1000, {1: 0})
    for fold in (2, 1024):
        got = dedupe(impressions(spark, rows), "tweet_id", 1000, initial_state=state,
                     chunk_rows=16, fold_group=fold)
        assert kept_seqs(got) == want


def test_compound_key(spark):
    df = impressions(spark, [(1, 0, 1), (1, 10, 2)]).withColumn(
        "source_task", F.when(F.col("seq") == 2, 1).otherwise(0))
    assert kept_seqs(dedupe(df, ["tweet_id", "source_task"], 1000)) == [1, 2]
    assert kept_seqs(dedupe(df, "tweet_id", 1000)) == [1]


row_lists = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 6000), st.integers(0, 60)),
    min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=row_lists, chunk=st.sampled_from([2, 5, 1_000_000]), fold=st.sampled_from([1, 2, 1024]))
def test_matches_row_by_row_model(spark, rows, chunk, fold):
    # rows repeating a seq must be copies: make them equal to the first occurrence
    first = {}
    rows = [first.setdefault(seq, (k, ms, seq)) for k, ms, seq in rows]
    out = dedupe(impressions(spark, rows), "tweet_id", 1000, chunk_rows=chunk, fold_group=fold)
    got = kept_seqs(out)
    assert got == model_dedupe(rows, 1000)
    # idempotent: running the rule on its own output changes nothing
    assert kept_seqs(dedupe(out, "tweet_id", 1000, chunk_rows=chunk)) == got


def test_float_keys_group_nan_and_null(spark):
    rows = [(float("nan"), at(0), 1), (float("nan"), at(500), 2), (None, at(0), 3),
            (None, at(10), 4), (1.5, at(0), 5), (1.5, at(2000), 6)]
    df = spark.createDataFrame(rows, "k double, ts timestamp, seq bigint")
    assert kept_seqs(dedupe(df, "k", 1000)) == [1, 3, 5, 6]


@pytest.mark.parametrize("batch_rows,partitions", [(7, 3), (1, 5), (64, 1)])
def test_independent_of_arrow_batches_and_partitions(spark, batch_rows, partitions):
    rows = [(i % 4 if i % 9 else None, (i * 377) % 9000, i) for i in range(400)]
    rows += rows[:40]  # redelivered copies
    old = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch",
                                          "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        want = model_dedupe(rows, 1000)
        df = impressions(spark, rows)
        assert kept_seqs(dedupe(df, "tweet_id", 1000)) == want
        assert kept_seqs(dedupe(df, "tweet_id", 1000, chunk_rows=20, fold_group=2)) == want
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
