"""Long-lived hot keys, handed-over state, feeds without sequence numbers, audit buckets."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators.dedupe import _cut_into_chunks, dedupe, dedupe_state
from tidepool.operators.reports import late_rows
from tidepool.sources.tables import once_per_seq

START = dt.datetime(2026, 1, 1)


def test_hot_key_over_two_hundred_days(spark):
    # 3,000 rows of one key, more than an hour apart: all are kept
    rows = spark.range(3000).select(F.col("id").alias("seq"), F.lit(5).cast("long").alias("tweet_id"),
                                    F.timestamp_micros(F.lit(1_767_225_600_000_000) + F.col("id") * 5_760_000_000).alias("ts"))
    assert dedupe(rows, "tweet_id", 1000, chunk_rows=1000).count() == 3000


def test_burst_of_a_hot_key_is_cut_evenly(spark):
    # one row a day earlier, then 20,000 rows within 200 seconds, two at each instant
    at = F.when(F.col("id") == 0, -86_400_000_000).otherwise(F.expr("id div 2") * 20_000)
    rows = spark.range(20_000).select(F.col("id").alias("seq"), F.lit(5).cast("long").alias("tweet_id"),
                                      F.timestamp_micros(F.lit(1_767_225_600_000_000) + at).alias("ts"))
    timed = rows.withColumn("_dd_t", F.unix_micros("ts")).withColumn("_dd_q", F.col("seq"))
    sizes = [r["count"] for r in _cut_into_chunks(timed, ["tweet_id"], 1_000_000, 1000).groupBy("_dd_b").count().collect()]
    assert sum(sizes) == 10_001 and max(sizes) <= 1050
    whole = {r.seq for r in dedupe(rows, "tweet_id", 1000).collect()}
    assert {r.seq for r in dedupe(rows, "tweet_id", 1000, chunk_rows=1000, fold_group=3).collect()} == whole
    assert len(whole) == 201


def test_rows_without_seq_are_no_copies_of_each_other(spark):
    rows = spark.createDataFrame([(None, 5, START), (None, 5, START + dt.timedelta(seconds=2))], "seq long, tweet_id long, ts timestamp")
    assert dedupe(rows, "tweet_id", 1000).count() == 2


def test_state_newer_than_the_watermark_is_carried(spark):
    kept = spark.createDataFrame([], "tweet_id long, ts timestamp")
    previous = spark.createDataFrame([(1, START)], "tweet_id long, last_kept timestamp")
    state = dedupe_state(kept, "tweet_id", 1000, START - dt.timedelta(hours=7), previous=previous)
    assert [r.tweet_id for r in state.collect()] == [1]


def test_lines_without_seq_are_all_kept(spark):
    lines = spark.createDataFrame([(None, "a 1"), (None, "a 1"), (7, "b 2"), (7, "b 2")], "seq long, line string")
    assert once_per_seq(lines).count() == 3


def test_late_rows_over_sized_buckets(spark):
    rows = spark.range(500).select(F.col("id").alias("seq"), F.lit(1).cast("long").alias("tweet_id"),
                                   F.timestamp_seconds(F.col("id") * 60).alias("ingest_ts"),
                                   F.timestamp_seconds(F.when(F.col("id") == 400, 0).otherwise(F.col("id") * 60)).alias("ts"))
    found = late_rows(rows, 600_000_000)
    assert [r.seq for r in found.collect()] == [400]
    assert [r.seq for r in late_rows(rows, 600_000_000, bucket_us=7_000_000_000).collect()] == [400]
