from pyspark.sql import DataFrameWriter

from helpers import at, impressions
from tidepool.operators.dedupe import dedupe
from tidepool.operators.fanout import fan_out, keep_known, select_route, with_route
from tidepool.operators.subscriptions import parse_subscriptions, registry
from tidepool.sources.sinks import materialize
from tidepool.sources.tables import FEED_SCHEMA, ROSTER_SCHEMA


def scenario(spark):
    imps = impressions(spark, [(5, 0, 1), (5, 200, 2), (5, 1100, 3), (6, 1200, 4)])
    lines = spark.createDataFrame(
        [(10, at(100), "Google 5"), (11, at(300), "GOOGLE 5"), (12, at(400), "Initech 5"),
         (13, at(1100), "Apple 5")], FEED_SCHEMA)
    roster = spark.createDataFrame([("Google",), ("apple",), ("AMAZON",)], ROSTER_SCHEMA)
    return imps, lines, roster


def pairs(df):
    return sorted((r.customer, r.seq) for r in df.collect())


def test_fanout_is_not_retroactive_and_ignores_repeats(spark):
    imps, lines, roster = scenario(spark)
    subs, _ = parse_subscriptions(lines)
    reg = registry(subs)
    assert reg.count() == 3
    out = fan_out(imps, reg)
    assert pairs(out) == [("apple", 3), ("google", 2), ("google", 3), ("initech", 3)]
    delivered = fan_out(imps, keep_known(reg, roster))
    assert pairs(delivered) == [("apple", 3), ("google", 2), ("google", 3)]
    # with dedupe first: the impression at 0 nobody receives still suppresses the one at 200
    kept = dedupe(imps, "tweet_id", 1000)
    assert pairs(fan_out(kept, keep_known(reg, roster))) == [("apple", 3), ("google", 3)]


def test_null_key_matches_nothing(spark):
    imps = impressions(spark, [(None, 500, 1)])
    reg = spark.createDataFrame([(None, "google", at(0))],
                                "tweet_id bigint, customer string, since timestamp")
    assert fan_out(imps, reg).count() == 0


def test_route_and_selection(spark):
    imps, lines, roster = scenario(spark)
    subs, _ = parse_subscriptions(lines)
    d = with_route(fan_out(imps, keep_known(registry(subs), roster)))
    assert {r.route for r in d.collect()} == {"customer-google", "customer-apple"}
    assert pairs(select_route(d, "GOOGLE")) == [("google", 2), ("google", 3)]


def test_customer_folders_are_written_side_by_side(spark, tmp_path, monkeypatch):
    # a task that sorts its rows by folder first needs memory for all that it writes
    seen, name = [], "spark.sql.maxConcurrentOutputFileWriters"
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), parquet(self, *a, **k)))
    df = spark.range(500).selectExpr("id as seq", "concat('c', id % 70) as customer")
    usual = spark.conf.get(name)
    back = materialize(df, f"{tmp_path}/table", partition_by=["customer"])
    assert seen[0] > 1 and spark.conf.get(name) == usual
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
