"""Fixed-schema readers for the four inputs, as batch or streaming DataFrames.

Nothing is inferred from the data: every reader passes its schema, so a stream and a
batch read of the same folder agree and a malformed file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMPRESSION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("source_task", T.IntegerType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ROSTER_SCHEMA = T.StructType([T.StructField("customer", T.StringType())])

DEDUPE_STATE_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("last_kept", T.TimestampType()),
])

IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, streaming: bool,
          max_files_per_trigger: int | None = None) -> DataFrame:
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_impressions(spark: SparkSession, path: str, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Impressions: ``seq, tweet_id, ts, ingest_ts, source_task``."""
    return _read(spark, path, IMPRESSION_SCHEMA, streaming, max_files_per_trigger)


def read_feed(spark: SparkSession, path: str, streaming: bool = False,
              max_files_per_trigger: int | None = None, format: str = "parquet") -> DataFrame:
    """Subscription feed lines: ``seq, ts, line`` as received.

    ``format`` is ``parquet`` or ``json`` (records holding ``seq, ts, line``), or ``text``
    for bare line files: then ``line`` is each line, ``ts`` the file's modification time
    and ``seq`` is null.
    """
    if format == "parquet":
        return _read(spark, path, FEED_SCHEMA, streaming, max_files_per_trigger)
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if format == "json":
        return reader.schema(FEED_SCHEMA).json(path)
    if format == "text":
        raw = reader.option("lineSep", "\n").text(path)  # a carriage return ends no line
        return raw.select(F.lit(None).cast("bigint").alias("seq"),
                          F.col("_metadata.file_modification_time").alias("ts"),
                          F.col("value").alias("line"))
    raise ValueError("format must be parquet, json or text")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Customers that have an output of their own."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def read_dedupe_state(spark: SparkSession, path: str) -> DataFrame:
    """Saved dedupe state: ``tweet_id, last_kept`` (``last_kept`` may be null)."""
    return spark.read.schema(DEDUPE_STATE_SCHEMA).parquet(path)


def once_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Drop redelivered copies: rows that repeat an earlier ``seq`` are equal to it.

    The shuffle is on ``seq``, which is evenly spread, and partial aggregation removes
    copies that sit near each other before anything is exchanged. Rows without a ``seq``,
    like those of plain text feeds, are never copies of each other.
    """
    own = F.when(F.col(seq).isNull(), F.monotonically_increasing_id())
    return df.withColumn("_own", own).dropDuplicates([seq, "_own"]).drop("_own")
