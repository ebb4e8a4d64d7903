"""How deliveries and hot keys spread over time: latencies, late subscriptions, chunk plans.

Running counts over a whole group are taken in two steps, over coarse buckets of time and
then inside the buckets, so no task reads all rows of a hot customer or key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)
MINUTE_MS = 60_000


def latencies(impressions: DataFrame, reg: DataFrame, key: str = "tweet_id") -> DataFrame:
    """Deliveries counted by latency: (customer, latency_ms, n). The latency runs from the
    start of the subscription to the arrival of the impression."""
    r = reg.select(F.col(key).alias("_rk"), "customer", "since")
    joined = impressions.join(r, (impressions[key] == r["_rk"]) & (r["since"] <= impressions["ts"]))
    micros = F.unix_micros("ingest_ts") - F.unix_micros("since")
    latency = F.expr("(micros - pmod(micros, 1000)) div 1000")  # rounded down, below zero too
    return joined.withColumn("micros", micros).groupBy("customer", latency.alias("latency_ms")).agg(F.count(F.lit(1)).alias("n"))


def latency_spread(counted: DataFrame) -> DataFrame:
    """Per customer, from ``latencies``: deliveries, least and greatest latency, and exact
    percentiles, each the smallest latency that so many percent do not exceed.

    A first pass over minutes finds those that hold a percentile; only their rows are put in
    order by the millisecond. ``counted`` is read twice, so it should be a stored table."""
    counted = counted.withColumn("minute", F.expr(f"latency_ms div {MINUTE_MS}"))
    minutes = counted.groupBy("customer", "minute").agg(
        F.sum("n").alias("n"), F.min("latency_ms").alias("low"), F.max("latency_ms").alias("high"))
    upto = F.sum("n").over(Window.partitionBy("customer").orderBy("minute"))
    minutes = (minutes.withColumn("upto", upto)
               .withColumn("total", F.sum("n").over(Window.partitionBy("customer"))))

    def reached(count: Column, percent: int) -> Column:
        return 100 * count >= percent * F.col("total")

    holds = F.lit(False)
    for p in PERCENTILES:
        holds = holds | (reached(F.col("upto"), p) & ~reached(F.col("upto") - F.col("n"), p))
    chosen = minutes.where(holds).select("customer", "minute", "total", (F.col("upto") - F.col("n")).alias("before"))
    inside = Window.partitionBy("customer", "minute").orderBy("latency_ms")
    ranked = (counted.join(chosen, ["customer", "minute"])
              .withColumn("upto", F.col("before") + F.sum("n").over(inside)))
    percentiles = ranked.groupBy("customer").agg(
        *(F.min(F.when(reached(F.col("upto"), p), F.col("latency_ms"))).alias(f"p{p}_ms") for p in PERCENTILES))
    whole = minutes.groupBy("customer").agg(F.sum("n").alias("deliveries"), F.min("low").alias("min_ms"),
                                            F.max("high").alias("max_ms"))
    return whole.join(percentiles, "customer").select(
        "customer", "deliveries", "min_ms", *(f"p{p}_ms" for p in PERCENTILES), "max_ms")


def late_subscriptions(impressions: DataFrame, subscriptions: DataFrame, arrivals: DataFrame,
                       key: str = "tweet_id") -> DataFrame:
    """Deliveries for which no subscription line had arrived when the impression did, counted
    per customer and UTC date of the impression.

    A line arrives at its first time in ``arrivals`` (seq, arrived_ts), or at its own ``ts`` if
    it has none. For each customer and key, the lines become spans of event time, each with the
    earliest arrival so far; an impression falls into one span at most."""
    first = arrivals.groupBy("seq").agg(F.min("arrived_ts").alias("arrived"))
    pair = Window.partitionBy(key, "customer").orderBy("ts")
    spans = (subscriptions.join(first, "seq", "left")
             .groupBy(key, "customer", "ts").agg(F.min(F.coalesce("arrived", "ts")).alias("arrived"))
             .withColumn("known", F.min("arrived").over(pair))
             .withColumn("before", F.lag("known").over(pair))
             .where("before is null or known < before")
             .withColumn("until", F.lead("ts").over(pair))
             .select(F.col(key).alias("_rk"), "customer", F.col("ts").alias("_from"), "until", "known"))
    late = impressions.join(spans, (impressions[key] == spans["_rk"]) & (spans["_from"] <= impressions["ts"])
                            & (spans["until"].isNull() | (impressions["ts"] < spans["until"]))
                            & (spans["known"] > impressions["ingest_ts"]))
    return (late.groupBy("customer", F.to_date(impressions["ts"]).alias("day"))
            .agg(F.count(F.lit(1)).alias("late_deliveries")))


def chunk_plan(counted: DataFrame, partitions: int, key: str = "tweet_id") -> DataFrame:
    """Chunks of time of about even size for each key with more rows than one of
    ``partitions`` equal parts of the input: (key, chunk, chunks, from_ts, to_ts, rows).

    ``counted`` holds the rows per key and instant (key, ts, n) and should be a stored table. Rows
    of one instant stay together. There are fewer hot keys than partitions, and at most
    that many chunks of each."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    capacity = max(-(-total // partitions), 1)
    hot = (counted.groupBy(key).agg(F.sum("n").alias("size")).where(F.col("size") > capacity)
           .select(F.col(key).alias("_hot")))
    rows = (counted.join(hot, counted[key].eqNullSafe(hot["_hot"]), "left_semi")
            .withColumn("second", F.date_trunc("second", "ts")))
    seconds = rows.groupBy(key, "second").agg(F.sum("n").alias("m"))
    before = F.sum("m").over(Window.partitionBy(key).orderBy("second")) - F.col("m")
    seconds = seconds.select(F.col(key).alias("_k"), F.col("second").alias("_s"), before.alias("before"))
    inside = F.sum("n").over(Window.partitionBy(key, "second").orderBy("ts")) - F.col("n")
    cells = (rows.withColumn("inside", inside)
             .join(seconds, rows[key].eqNullSafe(seconds["_k"]) & (F.col("second") == seconds["_s"]))
             .groupBy(key, F.expr(f"(before + inside) div {capacity}").alias("cell"))
             .agg(F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"), F.sum("n").alias("rows")))
    return cells.select(
        key, F.row_number().over(Window.partitionBy(key).orderBy("cell")).cast("long").alias("chunk"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("chunks"), "from_ts", "to_ts", "rows")
