"""Sinks: committed tables, per-customer delivery folders and text-line outputs.

Every write goes through Spark's file commit protocol, so a failed job leaves no visible
partial output. ``materialize`` makes a batch job restartable: a stage whose output is
already committed in the job's folder is read back instead of recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import path_exists

DELIVERY_COLUMNS = ["customer", "route", "seq", "tweet_id", "ts", "ingest_ts", "source_task"]
OPEN_FOLDERS = 64  # folders that a task writes to side by side


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the output of a committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Write to up to ``OPEN_FOLDERS`` folders at once. A task then needn't sort its rows by folder first,
    which takes memory with all that it writes; rows beyond so many folders are still sorted."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(name)
    spark.conf.set(name, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet once and return the table read back from disk.

    On a rerun with the same folder a committed stage is reused, so a restarted job
    resumes after its last finished stage. Writing also cuts the lineage.
    """
    spark = df.sparkSession
    if not committed(spark, path):
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with open_folders(spark):
            w.parquet(path)
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(path).select(*df.columns)


def write_text(df: DataFrame, path: str, text: str = "text",
               partition_by: list[str] | None = None) -> None:
    """Write one text line per row (``text`` column), optionally one folder per value."""
    spark = df.sparkSession
    if committed(spark, path):
        return
    cols = [text] + list(partition_by or [])
    w = df.select(*cols).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with open_folders(spark):
        w.text(path)


def read_text(spark: SparkSession, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Read text lines written by ``write_text`` (column ``text`` plus partitions)."""
    fields = [T.StructField("value", T.StringType())]
    fields += [T.StructField(p, T.StringType()) for p in (partition_by or [])]
    return (spark.read.schema(T.StructType(fields)).text(path)
            .withColumnRenamed("value", "text"))


def write_deliveries(df: DataFrame, path: str) -> DataFrame:
    """Write deliveries with one folder per customer; returns the table read back."""
    return materialize(df.select(*DELIVERY_COLUMNS), path, partition_by=["customer"])


def delivery_schema() -> T.StructType:
    from tidepool.sources.tables import IMPRESSION_SCHEMA
    return T.StructType([T.StructField("route", T.StringType())] + IMPRESSION_SCHEMA.fields
                        + [T.StructField("customer", T.StringType())])


def read_deliveries(spark: SparkSession, path: str, customer: str | None = None) -> DataFrame:
    """Read per-customer delivery folders; with ``customer``, only that customer's folder
    is listed and read (a partition filter, matched case-blind)."""
    df = spark.read.schema(delivery_schema()).parquet(path)
    if customer is not None:
        df = df.where(F.col("customer") == F.lower(F.lit(customer)))
    return df.select(*DELIVERY_COLUMNS)


def export_text(df: DataFrame, kind: str, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write rows in their text form, one line each; returns the lines written.

    ``kind``: ``impression`` (needs ``tweet_id``), ``customer`` (``customer``),
    ``subscription`` (``customer, tweet_id``), ``delivery`` (``customer, tweet_id``) or
    ``delivery_log`` (``customer, tweet_id``). With ``partition_by`` each value gets its
    own folder, e.g. one per customer.
    """
    from tidepool.functions import text as tx
    forms = {
        "impression": lambda: tx.impression_text(F.col("tweet_id")),
        "customer": lambda: tx.customer_text(F.col("customer")),
        "subscription": lambda: tx.subscription_text(F.col("customer"), F.col("tweet_id")),
        "delivery": lambda: tx.delivery_text(F.col("customer"), F.col("tweet_id")),
        "delivery_log": lambda: tx.delivery_log_text(F.col("customer"), F.col("tweet_id")),
    }
    if kind not in forms:
        raise ValueError(f"unknown text form {kind!r}")
    lines = df.select(*(partition_by or []), forms[kind]().alias("text"))
    write_text(lines, path, partition_by=partition_by)
    return read_text(df.sparkSession, path, partition_by)
