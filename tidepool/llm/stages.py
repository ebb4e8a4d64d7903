"""Helpers that the operators of this package share: tables written between stages, whole
groups out of sorted Arrow batches, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_run_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a table in the shared folder and read it back. What follows
    starts from the written files, so a lost executor costs no earlier stage."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of the table has, in whatever case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 1 << 15) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row where each group starts (and the row count).

    The batches must be sorted by the integer columns ``keys``. Only the last group of a
    batch waits for the next one, so memory follows the largest group."""
    waiting: list[pa.RecordBatch] = []
    held = 0

    def cut(table):
        changes = np.zeros(max(table.num_rows - 1, 0), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changes |= values[1:] != values[:-1]
        return np.concatenate(([0], np.flatnonzero(changes) + 1, [table.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        starts = cut(table)
        if len(starts) > 2:
            yield table.slice(0, starts[-2]), starts[:-1]
            table = table.slice(starts[-2])
        waiting, held = table.to_batches(), 0
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, cut(table)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges (a, b): one row (node, component) for
    each node of an edge, the component being its smallest node.

    Every round hangs each node's larger neighbours on its smallest one, then its smaller
    neighbours on the smallest of them, until nothing changes. The rows of a round are at
    most the edges; a node with many neighbours is pre-aggregated, never gathered."""
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.join(lowest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(hung.join(lowest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            roots = links.select(F.col("b").alias("node")).distinct()
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(roots.select("node", F.col("node").alias("component"))))
        mark = now
