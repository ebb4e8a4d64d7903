"""Deal rows out to shards of limited size by extendible hashing.

A directory maps prefixes of a row's hash bits to shards. It starts with one shard for all rows;
only a shard over the limit splits on its next bit. So shards fill evenly whatever the row
sizes are, and adding rows later splits few of them.

A row's bits are the hash of its key, then the hash of its text, then a number of its own.
The latter two matter only where one key has more rows than fit into a shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import free_name, stored

STEP = 16  # bits that a pass over the rows of full shards looks ahead
MOST_BITS = 192


def assign_shards(docs: DataFrame, limit: int = 128 << 20) -> DataFrame:
    """Shard of each row (doc_id, text) by its bytes of text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (a null text has none), ``shard`` (the
    hash bits that lead to it; empty if all rows fit into one) and ``shard_bytes``. No shard
    exceeds ``limit``, except that a longer text has a shard of its own, its name ending in
    "+". Repeated rows and null keys are rows like others. Other columns are ignored."""
    hashes = (F.xxhash64("doc_id"), F.xxhash64("text"), F.xxhash64(F.monotonically_increasing_id()))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                              *(h.alias(f"h{k}") for k, h in enumerate(hashes))), "row-sizes")
    bits = F.concat(*(F.lpad(F.bin(f"h{k}"), 64, "0") for k in range(3)))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    done = [rows.where(F.col("n_bytes") > limit)
            .select("doc_id", "n_bytes", F.concat(bits, F.lit("+")).alias("shard"), F.col("n_bytes").alias("shard_bytes"))]
    left, depth = rows.where(F.col("n_bytes") <= limit), 0
    ahead = max(STEP, math.ceil(math.log2(total / limit + 1)) + 3)
    while depth < MOST_BITS:
        placed = left.withColumn("cell", F.substring(bits, 1, depth + ahead))
        cells = placed.groupBy("cell").agg(F.sum("n_bytes").alias("n"))
        prefixes = cells.select("cell", "n", F.explode(F.sequence(F.lit(depth), F.lit(depth + ahead))).alias("depth"))
        prefixes = prefixes.withColumn("shard", F.expr("substring(cell, 1, depth)"))
        fitting = prefixes.groupBy("shard").agg(F.sum("n").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
        directory = (prefixes.join(fitting, "shard").groupBy("cell")
                     .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("found")))
        judged = stored(placed.join(directory, "cell", "left")
                        .select("doc_id", "n_bytes", "h0", "h1", "h2", "found.shard", "found.shard_bytes"), "shards")
        done.append(judged.where("shard is not null").select("doc_id", "n_bytes", "shard", "shard_bytes"))
        left = judged.where("shard is null").select("doc_id", "n_bytes", "h0", "h1", "h2")
        if left.isEmpty():
            break
        depth, ahead = depth + ahead, STEP
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def write_shards(docs: DataFrame, path: str, limit: int = 128 << 20) -> None:
    """Write documents as Parquet, a folder ``shard=...`` for each shard. The doc_ids must be
    unique, since they tell which row belongs where; one row may lack its doc_id. If the documents
    have a column ``shard``, it stays as it is and the folders are named ``shard_=...``."""
    key, shard = free_name(docs, "key"), free_name(docs, "shard")
    shards = assign_shards(docs, limit).select(F.col("doc_id").alias(key), F.concat(F.lit("s"), "shard").alias(shard))
    placed = docs.join(shards, F.col("doc_id").eqNullSafe(F.col(key))).drop(key)
    placed.repartition(shard).write.partitionBy(shard).parquet(path)
