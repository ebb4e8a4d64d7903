"""The job inputs, read with fixed schemas from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import (read_dedupe_state, read_feed, read_impressions,
                                     read_roster, table_path)
from tidepool.session import set_partitions, set_utc

TTL_MS = 1000  # the dedupe window of both jobs: one second


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    set_utc(spark)
    rows = read_impressions(spark, table_path(data_dir, "impressions"))
    set_partitions(rows)
    return rows


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    set_utc(spark)
    return read_feed(spark, table_path(data_dir, "subscription_lines"))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_roster(spark, table_path(data_dir, "roster"))


def saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dedupe_state(spark, table_path(data_dir, "saved_dedupe_state"))


# Reference definitions in DuckDB SQL over the same tables (registered as views under
# their table names, session time zone UTC). Tests compare each job with the relation
# of the same meaning; each job module appends its final SELECT.
REFERENCE_CTES_SQL = """
WITH RECURSIVE
imp AS (SELECT DISTINCT * FROM impressions),
lines AS (SELECT DISTINCT * FROM subscription_lines),
roster_names AS (SELECT DISTINCT lower(customer) AS customer FROM roster),
tokens AS (SELECT *, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS tok FROM lines),
parsed AS (
  SELECT seq, ts, line, lower(tok[1]) AS customer,
         CASE WHEN regexp_full_match(tok[2], '[0-9]+') THEN try_cast(tok[2] AS BIGINT) END
           AS tweet_id
  FROM tokens),
subs AS (SELECT seq, ts, customer, tweet_id FROM parsed WHERE tweet_id IS NOT NULL),
rejects AS (SELECT seq, ts, line FROM parsed WHERE tweet_id IS NULL),
registry AS (SELECT tweet_id, customer, min(ts) AS since FROM subs GROUP BY 1, 2),
fanout AS (
  SELECT r.customer, i.seq, i.tweet_id, i.ts, i.ingest_ts, i.source_task
  FROM imp i JOIN registry r ON r.tweet_id = i.tweet_id AND r.since <= i.ts),
deliveries AS (
  SELECT customer, 'customer-' || customer AS route, seq, tweet_id, ts, ingest_ts, source_task
  FROM fanout WHERE customer IN (SELECT customer FROM roster_names)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ts, seq) AS rn FROM imp),
walk AS (
  SELECT tweet_id, rn, seq, ts AS last_kept, true AS kept FROM ranked WHERE rn = 1
  UNION ALL
  SELECT r.tweet_id, r.rn, r.seq,
         CASE WHEN r.ts >= w.last_kept + INTERVAL 1 SECOND THEN r.ts ELSE w.last_kept END,
         r.ts >= w.last_kept + INTERVAL 1 SECOND
  FROM walk w JOIN ranked r
    ON r.tweet_id IS NOT DISTINCT FROM w.tweet_id AND r.rn = w.rn + 1),
deduped AS (
  SELECT i.* FROM imp i WHERE i.seq IN (SELECT seq FROM walk WHERE kept))
"""
