"""Subscription feed: parsing, quarantine, the registry and its views.

A subscription asks that a customer receive the impressions of a tweet. It starts at
``since``, the earliest time any valid line for the pair was received; repeats change
nothing and nothing ends it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import customer_token, normalize_name, parsed_id


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``customer`` and ``tweet_id`` (null when the line does not parse)."""
    col = F.col(line)
    return (lines
            .withColumn("customer", F.when(parsed_id(col).isNotNull(), customer_token(col)))
            .withColumn("tweet_id", parsed_id(col)))


def parse_subscriptions(lines: DataFrame, on_error: str = "quarantine",
                        line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split feed lines into typed subscriptions and rejected lines.

    Returns ``(subscriptions, rejects)``: ``seq, ts, customer, tweet_id`` for every line
    that parses and ``seq, ts, line`` (unchanged) for every line that does not. With
    ``on_error="fail"`` the subscriptions plan raises on the first malformed line it
    meets, naming its ``seq`` and text, and ``rejects`` is empty.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parse_lines(lines, line)
    keep = [c for c in lines.columns if c != line]
    rejects = parsed.where(F.col("tweet_id").isNull()).select(*lines.columns)
    if on_error == "fail":
        checked = parsed.withColumn(
            "tweet_id",
            F.when(F.col("tweet_id").isNull(),
                   F.raise_error(F.concat(
                       F.lit("malformed subscription line: seq="),
                       F.coalesce(F.col("seq").cast("string"), F.lit("null")),
                       F.lit(" line="),
                       F.coalesce(F.to_json(F.struct(F.col(line).alias("l"))), F.lit("null")))))
            .otherwise(F.col("tweet_id")).cast("bigint"))
        return checked.select(*keep, "customer", "tweet_id"), rejects.limit(0)
    subs = parsed.where(F.col("tweet_id").isNotNull()).select(*keep, "customer", "tweet_id")
    return subs, rejects


def normalize_customers(df: DataFrame, col: str = "customer") -> DataFrame:
    """Lower-case a customer column so identity ignores case (names are not trimmed)."""
    return df.withColumn(col, normalize_name(F.col(col)))


def roster_names(roster: DataFrame, col: str = "customer") -> DataFrame:
    """Distinct lower-cased roster names."""
    return roster.select(normalize_name(F.col(col)).alias("customer")).distinct()


def registry(subscriptions: DataFrame, keys: tuple[str, ...] = ("tweet_id",),
             ts: str = "ts") -> DataFrame:
    """One row per (key, customer): ``since`` = the earliest time it was received.

    A grouped ``min``; partial aggregation removes repeats before the exchange.
    """
    return (subscriptions.groupBy(*keys, "customer")
            .agg(F.min(ts).alias("since")))


def merge_registry(stored: DataFrame, increment: DataFrame,
                   keys: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """Upsert an increment of registry rows into a stored registry.

    A new pair is inserted; an existing pair keeps the earlier ``since``. Merging the
    same increment twice changes nothing.
    """
    cols = [*keys, "customer", "since"]
    return (stored.select(*cols).unionByName(increment.select(*cols))
            .groupBy(*keys, "customer").agg(F.min("since").alias("since")))


def subscribers_as_of(reg: DataFrame, as_of: dt.datetime | str,
                      keys: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """Per key, the customers subscribed at ``as_of`` in the order they subscribed.

    ``customers`` is ordered by ``since`` then by name (binary order); ``subscribers`` is
    its length. The list of one key is bounded by the number of customers, not by the
    number of impressions.
    """
    bound = F.lit(as_of).cast("timestamp")
    return (reg.where(F.col("since") <= bound)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("since", "customer"))).alias("_s"))
            .select(*keys,
                    F.transform("_s", lambda s: s["customer"]).alias("customers"),
                    F.size("_s").cast("bigint").alias("subscribers")))


def first_subscriptions(subscriptions: DataFrame,
                        keys: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """One notice per (key, customer): the ``seq`` and ``ts`` of its lowest-``seq`` line."""
    return (subscriptions.groupBy(*keys, "customer")
            .agg(F.min(F.struct("seq", "ts")).alias("_f"))
            .select(*keys, "customer", F.col("_f.seq").alias("seq"), F.col("_f.ts").alias("ts")))
