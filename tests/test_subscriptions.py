
import pytest
from pyspark.sql import Row

from helpers import at
from tidepool.operators.subscriptions import (merge_registry, parse_subscriptions, registry,
                                              subscribers_as_of)
from tidepool.sources.tables import FEED_SCHEMA

GOOD = {
    "Lumora 5": ("lumora", 5), "LUMORA,5": ("lumora", 5), "Lumora -5": ("lumora", 5),
    "Lumora 5.9": ("lumora", 5), "Lumora 005 ok": ("lumora", 5), "my_co 5": ("my_co", 5),
    "Café 5": ("caf", 5), " 5": ("", 5), "Lumora\t 5 extra": ("lumora", 5),
    "Lumora 9223372036854775807": ("lumora", 9223372036854775807),
    "Lumora 5\r": ("lumora", 5), "norvane 007": ("norvane", 7),
}
BAD = [" Lumora 5", "Lumora", "Lumora ", "", "Lumora x", "Lumora x12", "Lumora 1e3",
       "Lumora 0x10", "Lumora 1_000", "Lumora 9223372036854775808", "TESSALY-EU 5",
       "Lumora １２", "AT&T 5", None]


def feed(spark, lines):
    return spark.createDataFrame([(i, at(i), l) for i, l in enumerate(lines)], FEED_SCHEMA)


def test_grammar(spark):
    lines = list(GOOD) + BAD
    subs, rejects = parse_subscriptions(feed(spark, lines))
    got = {lines[r.seq]: (r.customer, r.tweet_id) for r in subs.collect()}
    assert got == GOOD
    rej = sorted(r.seq for r in rejects.collect())
    assert [lines[i] for i in rej] == BAD
    # rejected lines are kept exactly as read
    assert {r.seq: r.line for r in rejects.collect()} == {i: lines[i] for i in rej}


def test_fail_mode_raises_with_the_line(spark):
    subs, _ = parse_subscriptions(feed(spark, ["Lumora 5", "Lumora x"]), on_error="fail")
    with pytest.raises(Exception, match="seq=1"):
        subs.collect()
    ok, _ = parse_subscriptions(feed(spark, ["Lumora 5"]), on_error="fail")
    assert [(r.customer, r.tweet_id) for r in ok.collect()] == [("lumora", 5)]


def test_registry_repeats_and_case(spark):
    subs, _ = parse_subscriptions(feed(spark, ["Google 5", "GOOGLE 5", "google 6", "Apple 5"]))
    reg = sorted((r.tweet_id, r.customer, r.since) for r in registry(subs).collect())
    assert reg == [(5, "apple", at(3)), (5, "google", at(0)), (6, "google", at(2))]


def test_merge_is_idempotent_and_keeps_earlier_since(spark):
    schema = "tweet_id bigint, customer string, since timestamp"
    stored = spark.createDataFrame([(5, "a", at(100)), (6, "b", at(0))], schema)
    inc = spark.createDataFrame([(5, "a", at(50)), (7, "c", at(9))], schema)
    once = merge_registry(stored, inc)
    twice = merge_registry(once, inc)
    want = [(5, "a", at(50)), (6, "b", at(0)), (7, "c", at(9))]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_subscribers_order(spark):
    schema = "tweet_id bigint, customer string, since timestamp"
    reg = spark.createDataFrame([(5, "b", at(1)), (5, "a", at(1)), (5, "c", at(0)),
                                 (5, "z", at(9)), (6, "x", at(20))], schema)
    got = subscribers_as_of(reg, at(5)).collect()
    assert [Row(tweet_id=5, customers=["c", "a", "b"], subscribers=3)] == got
