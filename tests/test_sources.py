import os

from pyspark.sql import functions as F

from helpers import at
from tidepool import session
from tidepool.session import new_run_dir
from tidepool.sources.sinks import export_text, read_deliveries, write_deliveries
from tidepool.sources.tables import FEED_SCHEMA, read_feed


def test_feed_formats(spark):
    work = new_run_dir(spark, "test-feed")
    df = spark.createDataFrame([(1, at(0), "Google 5"), (2, at(1), "x")], FEED_SCHEMA)
    df.write.json(f"{work}/json")
    assert sorted(read_feed(spark, f"{work}/json", format="json").collect()) == sorted(df.collect())
    df.select("line").write.text(f"{work}/text")
    got = read_feed(spark, f"{work}/text", format="text").collect()
    assert sorted(r.line for r in got) == ["Google 5", "x"]
    assert all(r.seq is None and r.ts is not None for r in got)


def test_text_forms(spark):
    work = new_run_dir(spark, "test-text")
    df = spark.createDataFrame([("google", 5), ("apple", None)], "customer string, tweet_id bigint")
    want = {
        "impression": {"TweetImpression(5)", "TweetImpression(null)"},
        "customer": {"Customer(google)", "Customer(apple)"},
        "subscription": {"TweetSubscription(Customer(google), 5)",
                         "TweetSubscription(Customer(apple), null)"},
        "delivery": {"CustomerImpression(Customer(google), TweetImpression(5))",
                     "CustomerImpression(Customer(apple), TweetImpression(null))"},
        "delivery_log": {"Delivering TweetImpression(5) to sink for Customer(google)",
                         "Delivering TweetImpression(null) to sink for Customer(apple)"},
    }
    for kind, lines in want.items():
        assert {r.text for r in export_text(df, kind, f"{work}/{kind}").collect()} == lines
    per = export_text(df, "delivery_log", f"{work}/per", partition_by=["customer"])
    assert {r.customer for r in per.collect()} == {"google", "apple"}
    assert os.path.isdir(f"{work}/per/customer=google")


def test_delivery_folders_prune_to_one_customer(spark):
    work = new_run_dir(spark, "test-deliveries")
    rows = [("google", "customer-google", 1, 5, at(0), at(0), 0),
            ("apple", "customer-apple", 2, 5, at(0), at(0), 0)]
    df = spark.createDataFrame(rows, "customer string, route string, seq bigint, tweet_id bigint,"
                                     " ts timestamp, ingest_ts timestamp, source_task int")
    write_deliveries(df, f"{work}/d")
    one = read_deliveries(spark, f"{work}/d", customer="GOOGLE")
    assert [r.seq for r in one.collect()] == [1]
    plan = one._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "= google)]" in scan.split("PartitionFilters: ")[1]


def test_shuffles_have_more_parts_for_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 10_000)
    monkeypatch.setattr(session, "PARTITION_SIZE", 1 << 10)
    session.set_partitions(spark.range(1_000_000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        rows = spark.range(1_000_000).repartition("id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
        monkeypatch.undo()
        session.set_partitions(spark.range(1))
    assert len(rows) == 100 and max(r["count"] for r in rows) < 20_000
