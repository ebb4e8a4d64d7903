"""Live streams: each job against its reference SQL, and hand cases on disorder, restarts, late
subscriptions, feeds without numbers, and what the state keeps."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from helpers import at, impressions
from reference import duck, rows
from tidepool.plans import stream_jobs as sj
from tidepool.session import new_run_dir
from tidepool.sources.replay import stage_slices
from tidepool.sources.tables import IMPRESSION_SCHEMA, read_impressions
from tidepool.streaming.queries import run_available

LATE = dt.timedelta(seconds=5)

JOBS = [
    (sj.dedupe_job_stream, sj.DEDUPE_STREAM_SQL),
    (sj.resume_dedupe_job, sj.DEDUPE_STREAM_SQL),
    (sj.rescale_dedupe_job, sj.DEDUPE_STREAM_SQL),
    (sj.dedupe_backfill_handover, sj.HANDOVER_SQL),
    (sj.dedupe_by_arrival_time_stream, sj.ARRIVAL_STREAM_SQL),
    (sj.dedupe_by_tweet_and_task_stream, sj.TWEET_AND_TASK_STREAM_SQL),
    (sj.dedupe_stream_state, sj.STREAM_STATE_SQL),
    (sj.fanout_impressions_stream, sj.FANOUT_STREAM_SQL),
    (sj.delivery_job_stream, sj.DELIVERY_STREAM_SQL),
    (sj.resume_delivery_job, sj.DELIVERY_STREAM_SQL),
    (sj.deduped_delivery_job_stream, sj.DEDUPED_DELIVERY_STREAM_SQL),
    (sj.resume_deduped_delivery_job, sj.DEDUPED_DELIVERY_STREAM_SQL),
    (sj.delivery_stream_stored_registry, sj.DELIVERY_STREAM_SQL),
    (sj.activation_notices, sj.NOTICES_SQL),
    (sj.subscription_registry_stream, sj.REGISTRY_STREAM_SQL),
]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference(spark, data_root, monkeypatch, job, sql):
    monkeypatch.setattr(sj, "MICRO_BATCHES", 2)
    data_dir = os.path.join(data_root, "sf0.001")
    assert rows(job(spark, data_dir)) == duck(data_dir, sql)


class Live:
    """A folder of impressions and the dedupe running on it."""

    def __init__(self, spark, make, name="kept"):
        self.spark, self.make, self.name, self.next_ms = spark, make, name, None
        self.work = new_run_dir(spark, "test-live")

    def add(self, df, slices=1):
        self.next_ms = stage_slices(df, ["ingest_ts", "seq"], f"{self.work}/in", slices, self.next_ms)
        return self

    def beat(self, when):
        row = self.spark.createDataFrame([(None, None, when, None, None)], IMPRESSION_SCHEMA)
        return self.add(row)

    def run(self):
        stream = self.make(read_impressions(self.spark, f"{self.work}/in", streaming=True, max_files_per_trigger=1))
        run_available(stream, f"{self.work}/{self.name}", self.checkpoint)
        return self.spark.read.schema(IMPRESSION_SCHEMA).parquet(f"{self.work}/{self.name}")

    @property
    def checkpoint(self):
        return f"{self.work}/checkpoint-{self.name}"


class _Memory(dict):
    """State of a lane in plain memory, which counts how often its entries are listed."""
    listed, getValue, updateValue, containsKey, removeKey = 0, dict.get, dict.__setitem__, dict.__contains__, dict.pop

    def keys(self):
        self.listed += 1
        return list(dict.keys(self))

    exists = dict.__len__
    get = lambda self: self["rows"]
    put = lambda self, rows: self.update(rows=rows)


def test_a_larger_table_arrives_in_more_micro_batches_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(sj, "FILE_ROWS", 10)
    monkeypatch.setattr(sj, "FILES_AT_ONCE", 2)
    work = new_run_dir(spark, "micro-batches")
    source = sj._impressions(work).arrive(impressions(spark, [(1, i, i) for i in range(200)]))
    sizes = []
    query = (source.read(spark).writeStream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda batch, _: sizes.append(batch.count())).start())
    query.awaitTermination()
    assert sum(sizes) == 200 and max(sizes) <= 40
