"""Jobs on how deliveries and hot tweets spread over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import timing
from tidepool.operators.fanout import keep_known
from tidepool.operators.subscriptions import parse_subscriptions, registry
from tidepool.plans import inputs
from tidepool.session import new_run_dir
from tidepool.sources.sinks import materialize
from tidepool.sources.tables import once_per_seq, table_path

PARTITIONS = 200  # that the chunk plan deals the impressions out to


def _subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed lines of roster customers."""
    subs, _ = parse_subscriptions(once_per_seq(inputs.feed(spark, data_dir)))
    return keep_known(subs, inputs.roster(spark, data_dir))


def delivery_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster customer, how long after the subscription its deliveries come in."""
    counted = timing.latencies(once_per_seq(inputs.impressions(spark, data_dir)),
                               registry(_subscriptions(spark, data_dir)))
    return timing.latency_spread(materialize(counted, f"{new_run_dir(spark, 'latency')}/counted"))


def late_subscriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that only happened because a subscription line arrived after the
    impression: what waiting for late lines gains."""
    arrivals = spark.read.schema("seq long, arrived_ts timestamp").parquet(table_path(data_dir, "feed_arrivals"))
    return timing.late_subscriptions(once_per_seq(inputs.impressions(spark, data_dir)),
                                     _subscriptions(spark, data_dir), arrivals)


def chunk_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hot tweet, chunks of time of even size that its dedupe can be split into."""
    counted = (once_per_seq(inputs.impressions(spark, data_dir))
               .groupBy("tweet_id", "ts").agg(F.count(F.lit(1)).alias("n")))
    return timing.chunk_plan(materialize(counted, f"{new_run_dir(spark, 'chunk-plan')}/counted"), PARTITIONS)


# Reference SQL (DuckDB) for the jobs above.
_C = inputs.REFERENCE_CTES_SQL
LATENCY_SQL = _C + """
SELECT customer, count(*) AS deliveries, min(ms) AS min_ms,
       min(ms) FILTER (WHERE 100 * upto >= 50 * n) AS p50_ms,
       min(ms) FILTER (WHERE 100 * upto >= 90 * n) AS p90_ms,
       min(ms) FILTER (WHERE 100 * upto >= 99 * n) AS p99_ms, max(ms) AS max_ms
FROM (SELECT customer, ms, count(*) OVER (PARTITION BY customer) AS n,
             count(*) OVER (PARTITION BY customer ORDER BY ms) AS upto
      FROM (SELECT d.customer, floor((epoch_us(d.ingest_ts) - epoch_us(r.since)) / 1000)::BIGINT AS ms
            FROM deliveries d JOIN registry r USING (customer, tweet_id)))
GROUP BY customer
"""
LATE_SUBSCRIPTIONS_SQL = _C + """
SELECT customer, CAST(ts AS DATE) AS day, count(*) AS late_deliveries FROM (
  SELECT d.customer, d.seq, d.ts, d.ingest_ts, min(coalesce(a.arrived, s.ts)) AS known
  FROM deliveries d JOIN subs s ON s.customer = d.customer AND s.tweet_id = d.tweet_id AND s.ts <= d.ts
  LEFT JOIN (SELECT seq, min(arrived_ts) AS arrived FROM feed_arrivals GROUP BY seq) a ON a.seq = s.seq
  GROUP BY ALL)
WHERE known > ingest_ts GROUP BY 1, 2
"""
CHUNK_PLAN_SQL = _C + f"""
SELECT tweet_id, row_number() OVER (PARTITION BY tweet_id ORDER BY cell) AS chunk,
       count(*) OVER (PARTITION BY tweet_id) AS chunks, from_ts, to_ts, rows
FROM (SELECT tweet_id, b // capacity AS cell, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS rows
      FROM (SELECT tweet_id, ts, count(*) OVER (PARTITION BY tweet_id) AS n,
                   count(*) OVER (PARTITION BY tweet_id ORDER BY ts)
                   - count(*) OVER (PARTITION BY tweet_id, ts) AS b FROM imp),
           (SELECT (count(*) + {PARTITIONS} - 1) // {PARTITIONS} AS capacity FROM imp)
      WHERE n > capacity GROUP BY 1, 2)
"""
