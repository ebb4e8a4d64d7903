"""Fan-out of impressions to subscribers, the roster filter, and routing labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE_PREFIX = "customer-"


def fan_out(impressions: DataFrame, reg: DataFrame, key: str = "tweet_id",
            ts: str = "ts") -> DataFrame:
    """One row per impression and customer subscribed to its key at or before its time.

    An equi-join on the key with ``since <= ts`` as a residual condition. Not
    retroactive: an impression before ``since`` is never delivered. Null keys match
    nothing. Spark picks the join from measured sizes (adaptive execution broadcasts a
    registry that turns out small) and splits a hot key's partition when it is skewed.
    Output: ``customer`` followed by the impression's columns.
    """
    r = reg.select(F.col(key).alias("_rk"), F.col("customer"), F.col("since").alias("_since"))
    joined = impressions.join(
        r, (impressions[key] == r["_rk"]) & (r["_since"] <= impressions[ts]), "inner")
    return joined.select("customer", *[impressions[c] for c in impressions.columns])


def keep_known(df: DataFrame, roster: DataFrame, col: str = "customer") -> DataFrame:
    """Keep rows whose customer equals a lower-cased roster name (a semi-join).

    The roster is a small configuration table; Spark broadcasts it when its measured
    size is under the broadcast threshold.
    """
    names = roster.select(F.lower(F.col("customer")).alias("_rc")).distinct()
    return df.join(names, df[col] == names["_rc"], "left_semi")


def with_route(df: DataFrame, col: str = "customer") -> DataFrame:
    """Label each delivery with its one route, ``customer-<name>``."""
    return df.withColumn("route", F.concat(F.lit(ROUTE_PREFIX), F.col(col)))


def select_route(df: DataFrame, customer: str, col: str = "customer") -> DataFrame:
    """The sub-stream of one customer, chosen by name in any case.

    On data written by ``write_deliveries`` the predicate prunes partitions, so only
    that customer's folder is read.
    """
    return df.where(F.col(col) == F.lower(F.lit(customer)))
