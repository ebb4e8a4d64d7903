"""Deliveries added to an output already written: only what is missing, and nothing twice."""

import os
import tempfile
from types import SimpleNamespace

from helpers import at, impressions
from tidepool.operators.subscriptions import parse_subscriptions, registry
from tidepool.operators.timing import latencies
from tidepool.session import checkpoint_root, local_path, new_run_dir
from tidepool.sources.tables import FEED_SCHEMA, read_feed


def files(out, but=()):
    return {(d, f): os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(f"{local_path(out)}/deliveries") for f in names
            if "customer=" in d and not d.endswith(tuple(but))}


def rows(df):
    return sorted((r.customer, r.seq) for r in df.collect())


def test_a_carriage_return_ends_no_line_of_a_text_feed(spark):
    folder = new_run_dir(spark, "test-text")
    os.makedirs(local_path(folder))
    with open(f"{local_path(folder)}/feed.txt", "wb") as f:
        f.write(b"google\r5\napple 6\r\n\n")  # made-up lines
    lines = read_feed(spark, folder, format="text")
    assert sorted(r.line for r in lines.collect()) == ["", "apple 6\r", "google\r5"]
    assert sorted((r.customer, r.tweet_id) for r in parse_subscriptions(lines)[0].collect()) == [("apple", 6), ("google", 5)]


def test_latency_below_zero_is_rounded_down(spark):
    shown = impressions(spark, [(5, 10, 1)]).selectExpr("seq", "tweet_id", "ts", "timestamp_micros(unix_micros(ts) - 10500) as ingest_ts", "source_task")
    subs, _ = parse_subscriptions(spark.createDataFrame([(1, at(0), "google 5")], FEED_SCHEMA))  # made-up line
    assert [r.latency_ms for r in latencies(shown, registry(subs)).collect()] == [-1]


def test_a_session_without_a_checkpoint_folder_gets_one():
    made = []
    java = SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: bool(made), get=lambda: made[0])))
    context = SimpleNamespace(master="local[2]", _jsc=java, setCheckpointDir=made.append)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)  # settings cannot be changed
    root = checkpoint_root(session)
    assert root == checkpoint_root(session) == made[0] and root.startswith(tempfile.gettempdir())
