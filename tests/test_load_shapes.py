"""Load shapes built with spark.range: ten keys at ten rows a second, and one unbroken hot key."""

from pyspark.sql import functions as F

from tidepool import session
from tidepool.operators.dedupe import dedupe


def traffic(spark, n):
    # ten keys drawn by hash, ten rows per second (all ten share that second's time)
    return (spark.range(n)
            .select(F.col("id").alias("seq"),
                    (F.pmod(F.xxhash64("id", F.lit(42)), F.lit(10)) + 1).alias("tweet_id"),
                    F.timestamp_seconds(F.lit(1_704_067_200) + F.floor(F.col("id") / 10))
                    .alias("ts")))


def test_reference_traffic_survival(spark):
    df = traffic(spark, 100_000)
    assert dedupe(df, "tweet_id", 1000).count() == 65_084
    # the same with every key cut into time chunks
    assert dedupe(df, "tweet_id", 1000, chunk_rows=2_000).count() == 65_084


def test_unbroken_hot_key_keeps_every_second_row(spark):
    n = 200_000
    df = spark.range(n).select(
        F.col("id").alias("seq"), F.lit(1).cast("bigint").alias("tweet_id"),
        F.timestamp_micros(F.lit(1_704_067_200_000_000) + F.col("id") * 500_000).alias("ts"))
    for chunk in (1_000_000, 10_000):
        kept = dedupe(df, "tweet_id", 1000, chunk_rows=chunk)
        assert kept.count() == n // 2
        assert kept.where(F.col("seq") % 2 == 1).count() == 0


def test_a_task_reads_a_bounded_part_of_a_table(spark, tmp_path, monkeypatch):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor"]
    usual = {name: spark.conf.get(name, None) for name in names}
    monkeypatch.setattr(session, "PARTITION_SIZE", 20_000)
    traffic(spark, 400_000).repartition(64).write.parquet(f"{tmp_path}/table")
    try:
        session.set_partitions(spark.read.parquet(f"{tmp_path}/table"))
        assert spark.read.parquet(f"{tmp_path}/table").rdd.getNumPartitions() >= 64
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
