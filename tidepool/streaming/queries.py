"""Run a streaming DataFrame into a folder. Spark's checkpoint records the input position and
the state, and its file sink the committed files, so a stopped query continues where it was
and readers see every row once."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Keyed state with timers needs RocksDB; a commit then writes what changed, not whole files.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store for both sides of a join
}


def run_available(stream: DataFrame, folder: str, checkpoint: str, partition_by: list[str] | None = None,
                  format: str = "parquet") -> None:
    """Process everything that has arrived, in as many micro-batches as the sources allow, append
    the result to ``folder`` and stop. The next run with the same folders continues."""
    writer = stream.writeStream.format(format).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = stream.sparkSession.conf
    usual = {k: conf.get(k, None) for k in STATE_STORE}
    try:
        for k, v in STATE_STORE.items():
            conf.set(k, v)
        query = writer.start(folder)  # takes the settings along
    finally:
        for k, v in usual.items():
            conf.unset(k) if v is None else conf.set(k, v)
    query.awaitTermination()
