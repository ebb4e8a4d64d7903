"""Streaming jobs. Each replays the stored tables as live inputs (ordered files, a share of them
per micro-batch), runs the job to the end of its input, and returns what it wrote. The
``resume_*`` jobs stop midway and restart from the checkpoint.

A dedupe by event time holds rows back until nothing earlier can arrive. At the end of a replay
a heartbeat, a row that carries only a time, moves the watermark past them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import impression_text
from tidepool.operators.dedupe import dedupe, dedupe_state
from tidepool.operators.fanout import keep_known, with_route
from tidepool.operators.subscriptions import registry
from tidepool.plans import dedupe_jobs as _dj
from tidepool.plans import delivery_jobs as _vj
from tidepool.plans import inputs
from tidepool.plans.feed_jobs import REGISTRY_COLUMNS, parsed_feed
from tidepool.session import new_run_dir
from tidepool.sources.replay import stage_slices
from tidepool.sources.sinks import DELIVERY_COLUMNS, delivery_schema, materialize
from tidepool.sources.tables import FEED_SCHEMA, IMPRESSION_COLUMNS, IMPRESSION_SCHEMA, read_feed, read_impressions
from tidepool.streaming import feed
from tidepool.streaming.dedupe import dedupe_arrivals_stream, dedupe_stream, starting_state, suppressed_keys, waiting_rows
from tidepool.streaming.joins import fan_out_stream, match_salted
from tidepool.streaming.queries import run_available

LATENESS = dt.timedelta(hours=7)
SHORT_LATENESS = dt.timedelta(minutes=10)
STOP_AT = "2026-02-09 00:00:00"   # where the resume jobs stop their first run
HANDOVER_AT = "2026-02-02 00:00:01"  # batch/stream cut of the handover job
STATE_AT = dt.datetime(2026, 2, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)  # a heartbeat after every row
MICRO_BATCHES = 4        # at least so many, also of a small table
FILE_ROWS = 500_000      # rows that arrive in one file
FILES_AT_ONCE = 16       # most files in a micro-batch, so that its tasks hold no more rows when the table grows


class Replay:
    """A stored table arriving as files in a folder, in the given order."""

    def __init__(self, folder: str, order: list[str]):
        self.folder, self.order, self.next_ms, self.files = folder, order, None, MICRO_BATCHES

    def arrive(self, df: DataFrame) -> Replay:
        """Let rows arrive, in files of about ``FILE_ROWS`` rows."""
        self.files = max(MICRO_BATCHES, df.rdd.getNumPartitions(), -(-df.count() // FILE_ROWS))
        self.next_ms = stage_slices(df, self.order, self.folder, self.files, self.next_ms)
        return self

    def beat(self, spark: SparkSession, schema, **values) -> Replay:
        """Let a row arrive that has only the given columns."""
        row = spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema)
        self.next_ms = stage_slices(row, self.order, self.folder, 1, self.next_ms)
        return self

    def read(self, spark: SparkSession, reader=read_impressions) -> DataFrame:
        return reader(spark, self.folder, streaming=True, max_files_per_trigger=min(FILES_AT_ONCE, -(-self.files // MICRO_BATCHES)))


def _impressions(work: str) -> Replay:
    return Replay(f"{work}/input/impressions", ["ingest_ts", "seq"])


def _feed(work: str) -> Replay:
    return Replay(f"{work}/input/feed", ["seq"])


def _write_kept(kept: DataFrame, work: str, name: str = "kept") -> DataFrame:
    """Run a dedupe into a table, append its lines of text to a folder beside it, and return the table."""
    spark = kept.sparkSession
    out = kept.select(*IMPRESSION_COLUMNS, impression_text(F.col("tweet_id")).alias("text"))
    run_available(out, f"{work}/{name}", f"{work}/checkpoints/{name}")
    lines = spark.readStream.schema(out.schema).parquet(f"{work}/{name}").select("text")
    run_available(lines, f"{work}/{name}-text", f"{work}/checkpoints/{name}-text", format="text")
    return spark.read.schema(out.schema).parquet(f"{work}/{name}")


def _dedupe_stream(spark, data_dir, lateness=LATENESS, stop_at=None, keys="tweet_id") -> DataFrame:
    work = new_run_dir(spark, "dedupe-stream")
    rows, source = inputs.impressions(spark, data_dir), _impressions(work)

    def run():
        return _write_kept(dedupe_stream(source.read(spark), keys, inputs.TTL_MS, lateness), work)

    if stop_at:
        before = F.col("ingest_ts") < F.lit(stop_at).cast("timestamp")
        source.arrive(rows.where(before))
        run()
        rows = rows.where(~before)
    source.arrive(rows).beat(spark, IMPRESSION_SCHEMA, ts=END)
    return run()


def dedupe_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dedupe job on a live impression stream (seven hours of lateness)."""
    return _dedupe_stream(spark, data_dir)


def resume_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming dedupe stopped midway and resumed from its checkpoint."""
    return _dedupe_stream(spark, data_dir, stop_at=STOP_AT)


def dedupe_stream_short_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming dedupe with a ten-minute lateness: impressions arriving later than
    that are discarded, keeping state and latency small."""
    return _dedupe_stream(spark, data_dir, lateness=SHORT_LATENESS)


def dedupe_by_tweet_and_task_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming dedupe on a key of two columns: tweet and source subtask."""
    return _dedupe_stream(spark, data_dir, keys=["tweet_id", "source_task"]).drop("text")


def dedupe_by_arrival_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dedupe by arrival time on the live stream: every impression is decided in the
    micro-batch in which it arrives, and no closing row is needed."""
    work = new_run_dir(spark, "dedupe-arrivals-stream")
    source = _impressions(work).arrive(inputs.impressions(spark, data_dir))
    run_available(dedupe_arrivals_stream(source.read(spark), "tweet_id", inputs.TTL_MS), f"{work}/kept", f"{work}/checkpoints/kept")
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(f"{work}/kept")


def dedupe_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets that the live dedupe suppresses at an instant and when it last kept each, from
    the state in its checkpoint. A heartbeat has it decide on everything up to the instant."""
    work = new_run_dir(spark, "dedupe-stream-state")
    rows = inputs.impressions(spark, data_dir).where(F.col("ts") <= F.lit(STATE_AT))
    source = _impressions(work).arrive(rows).beat(spark, IMPRESSION_SCHEMA, ts=STATE_AT + LATENESS + dt.timedelta(milliseconds=1))
    _write_kept(dedupe_stream(source.read(spark), "tweet_id", inputs.TTL_MS, LATENESS), work)
    return suppressed_keys(spark, f"{work}/checkpoints/kept", STATE_AT, inputs.TTL_MS)


def rescale_dedupe_job(spark: SparkSession, data_dir: str, before: int = 4, after: int = 16) -> DataFrame:
    """The streaming dedupe stopped and continued on more state partitions than it started with.
    The new query starts from the old one's state: suppressed tweets and undecided impressions."""
    work = new_run_dir(spark, "rescale-dedupe")
    rows, now = inputs.impressions(spark, data_dir), F.lit(STOP_AT).cast("timestamp")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        old = _impressions(f"{work}/before").arrive(rows.where(F.col("ingest_ts") < now))
        first = _write_kept(dedupe_stream(old.read(spark), "tweet_id", inputs.TTL_MS, LATENESS), work, "kept-before")
        spark.conf.set("spark.sql.shuffle.partitions", after)
        checkpoint = f"{work}/checkpoints/kept-before"
        kept = spark.read.format("statestore").option("stateVarName", "kept").load(checkpoint).select(
            "list_element.tweet_id", F.timestamp_micros("list_element.last_kept").alias("last_kept"))
        state = materialize(starting_state(rows, "tweet_id", kept, waiting_rows(spark, checkpoint, rows)), f"{work}/state")
        new = _impressions(f"{work}/after").arrive(rows.where(F.col("ingest_ts") >= now)).beat(spark, IMPRESSION_SCHEMA, ts=END)
        second = _write_kept(dedupe_stream(new.read(spark), "tweet_id", inputs.TTL_MS, LATENESS, initial_state=state), work, "kept-after")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    return first.unionByName(second)


def dedupe_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedupe history before the cut in batch, then continue live from its state."""
    work = new_run_dir(spark, "dedupe-handover")
    cut = F.lit(HANDOVER_AT).cast("timestamp")
    rows = inputs.impressions(spark, data_dir)
    history = materialize(dedupe(rows.where(F.col("ts") < cut), "tweet_id", inputs.TTL_MS), f"{work}/backfill")
    kept = materialize(dedupe_state(history, "tweet_id", inputs.TTL_MS, cut), f"{work}/backfill_state")
    state = materialize(starting_state(rows, "tweet_id", kept), f"{work}/starting_state")
    source = _impressions(work).arrive(rows.where(F.col("ts") >= cut)).beat(spark, IMPRESSION_SCHEMA, ts=END)
    live = _write_kept(dedupe_stream(source.read(spark), "tweet_id", inputs.TTL_MS, LATENESS, initial_state=state), work)
    return history.unionByName(live.drop("text"))


def _delivery_stream(spark, data_dir, roster: bool = True, dedupe_ttl=None, stop_at=None) -> DataFrame:
    """Fan out the live impressions, write the deliveries (with a roster, one folder per customer)
    and the rejected lines beside them, and return what was delivered."""
    work = new_run_dir(spark, "delivery-stream")
    known = inputs.roster(spark, data_dir) if roster else None
    impressions, lines = inputs.impressions(spark, data_dir), inputs.feed(spark, data_dir)
    shown, said = _impressions(work), _feed(work)

    def run():
        found = fan_out_stream(shown.read(spark), said.read(spark, read_feed), LATENESS, known, dedupe_ttl)
        out = with_route(found).select(*DELIVERY_COLUMNS)
        run_available(out, f"{work}/deliveries", f"{work}/checkpoints/deliveries", ["customer"] if roster else None)
        run_available(feed.rejected_lines(said.read(spark, read_feed), LATENESS), f"{work}/quarantine", f"{work}/checkpoints/quarantine")

    if stop_at:
        stop = F.lit(stop_at).cast("timestamp")
        shown.arrive(impressions.where(F.col("ingest_ts") < stop))
        said.arrive(lines.where(F.col("ts") < stop))
        run()
        impressions, lines = impressions.where(F.col("ingest_ts") >= stop), lines.where(F.col("ts") >= stop)
    shown.arrive(impressions)
    said.arrive(lines)
    if dedupe_ttl is not None:
        # a feed's heartbeat is a line for a tweet that does not exist
        shown.beat(spark, IMPRESSION_SCHEMA, ts=END)
        said.beat(spark, FEED_SCHEMA, ts=END, line="heartbeat 0")
    run()
    return spark.read.schema(delivery_schema()).parquet(f"{work}/deliveries").select(*DELIVERY_COLUMNS)


def fanout_impressions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-out of the live impression stream to subscribers from the live feed."""
    return _delivery_stream(spark, data_dir, roster=False).drop("route")


def delivery_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery job on live impressions and a live feed."""
    return _delivery_stream(spark, data_dir)


def deduped_delivery_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated delivery job on live inputs."""
    return _delivery_stream(spark, data_dir, dedupe_ttl=inputs.TTL_MS)


def resume_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming delivery job stopped midway and resumed from its checkpoint."""
    return _delivery_stream(spark, data_dir, stop_at=STOP_AT)


def resume_deduped_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming deduplicated delivery job stopped midway and resumed."""
    return _delivery_stream(spark, data_dir, dedupe_ttl=inputs.TTL_MS, stop_at=STOP_AT)


def _stored_changes(spark, data_dir) -> DataFrame:
    """Follow the live feed: store what changes in the registry, and quarantine rejected lines."""
    work = new_run_dir(spark, "registry-stream")
    source = _feed(work).arrive(inputs.feed(spark, data_dir))
    changes = feed.registry_changes(source.read(spark, read_feed))
    run_available(changes, f"{work}/registry", f"{work}/checkpoints/registry")
    run_available(feed.rejected_lines(source.read(spark, read_feed), LATENESS), f"{work}/quarantine", f"{work}/checkpoints/quarantine")
    return spark.read.schema(changes.schema).parquet(f"{work}/registry")


def activation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A notice the first time a customer subscribes to a tweet, once per pair."""
    return feed.first_notices(_stored_changes(spark, data_dir))


def subscription_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored registry kept current from the live feed."""
    return feed.current_registry(_stored_changes(spark, data_dir))


def delivery_stream_stored_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream impressions against the stored registry table (a stream-static join).

    Copies are dropped by ``seq`` within the lateness bound, the registry is read once
    from its stored table and restricted to roster customers, and the file sink writes
    one folder per customer with exactly-once commits.
    """
    work = new_run_dir(spark, "stored-registry-stream")
    subs, _ = parsed_feed(spark, data_dir)
    stored = materialize(registry(subs).select(*REGISTRY_COLUMNS), f"{work}/registry")
    known = keep_known(stored, inputs.roster(spark, data_dir))
    source = _impressions(work).arrive(inputs.impressions(spark, data_dir))
    shown = source.read(spark).withWatermark("ts", "7 hours").dropDuplicatesWithinWatermark(["seq"])
    out = with_route(match_salted(shown, known, since="since")).select(*DELIVERY_COLUMNS)
    run_available(out, f"{work}/deliveries", f"{work}/checkpoints/deliveries", ["customer"])
    return spark.read.schema(delivery_schema()).parquet(f"{work}/deliveries").select(*DELIVERY_COLUMNS)


# Reference SQL (DuckDB): each streaming job, once its input is consumed, equals a batch
# relation.

DEDUPE_STREAM_SQL = _dj.DEDUPE_SQL
HANDOVER_SQL = _dj.DEDUPE_BY_DAY_SQL
FANOUT_STREAM_SQL = _vj.FANOUT_SQL
DELIVERY_STREAM_SQL = _vj.DELIVERY_SQL
DEDUPED_DELIVERY_STREAM_SQL = _vj.DEDUPED_DELIVERY_SQL
NOTICES_SQL = inputs.REFERENCE_CTES_SQL + """
SELECT tweet_id, customer, min(seq) AS seq, arg_min(ts, seq) AS ts FROM subs GROUP BY 1, 2
"""
REGISTRY_STREAM_SQL = inputs.REFERENCE_CTES_SQL + "SELECT tweet_id, customer, since FROM registry"
TWEET_AND_TASK_STREAM_SQL = _dj.TWEET_AND_TASK_SQL
ARRIVAL_STREAM_SQL = _dj.ARRIVAL_SQL
STREAM_STATE_SQL = _dj.DEDUPE_STATE_SQL
