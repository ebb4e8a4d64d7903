"""Monitoring reports over impressions, the feed and deliveries.

All are grouped aggregations with partial (map-side) aggregation, so a hot key costs
one partial row per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_stats(impressions: DataFrame, kept: DataFrame, key: str = "tweet_id",
               seq: str = "seq") -> DataFrame:
    """Per key: impressions (distinct seqs), kept, and dropped = impressions - kept.

    Both counts are partial aggregations; the two small results are joined on the key
    (null-safe, so the null key is one row).
    """
    arrived = impressions.groupBy(key).agg(F.count_distinct(seq).alias("impressions"))
    k = kept.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("kept"))
    j = arrived.join(k, arrived[key].eqNullSafe(k["_k"]), "left")
    return j.select(arrived[key].alias(key), F.col("impressions").cast("bigint"),
                    F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
                    (F.col("impressions") - F.coalesce(F.col("kept"), F.lit(0)))
                    .cast("bigint").alias("dropped"))


def top_keys(impressions: DataFrame, k: int = 10, key: str = "tweet_id") -> DataFrame:
    """The ``k`` most frequent non-null keys: rank, key, impressions and share of all
    rows with a non-null key. A global top-k (partial top-k per task, then merged);
    the total is a scalar subquery."""
    counts = (impressions.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("impressions")))
    total = counts.agg(F.sum("impressions")).scalar()
    top = counts.orderBy(F.desc("impressions"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("impressions"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key,
                      F.col("impressions").cast("bigint"),
                      (F.col("impressions") / total).cast("double").alias("share"))


def deliveries_by_day(deliveries: DataFrame, key: str = "tweet_id") -> DataFrame:
    """Per customer and UTC date of the impression: deliveries and distinct keys."""
    return (deliveries.groupBy("customer", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"),
                 F.count_distinct(key).cast("bigint").alias("tweets")))


def fanout_histogram(impressions: DataFrame, deliveries: DataFrame,
                     seq: str = "seq") -> DataFrame:
    """How many impressions reached 0, 1, 2 ... customers.

    Deliveries are counted per seq and left-joined to the distinct impressions on seq;
    both sides are partitioned by seq, so the join adds no exchange beyond the counts.
    """
    per = deliveries.groupBy(F.col(seq).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    imps = impressions.select(seq).distinct()
    j = imps.join(per, imps[seq] == per["_s"], "left")
    return (j.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("deliveries"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("impressions")))


def approx_distinct_per_customer(deliveries: DataFrame, key: str = "tweet_id",
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per customer with a HyperLogLog++ sketch: one pass,
    fixed memory per group, mergeable partial sketches."""
    return (deliveries.groupBy("customer")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_tweets")))


def feed_quality(lines: DataFrame, subscriptions: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: lines, parsed, rejected and parsed for roster customers."""
    r = roster_names.select(F.col("customer").alias("_rc"), F.lit(True).alias("_on"))
    subs = subscriptions.join(r, subscriptions["customer"] == r["_rc"], "left")
    parsed = subs.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count(F.when(F.col("_on"), 1)).alias("for_roster"))
    all_lines = lines.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    j = all_lines.join(parsed, "day", "left")
    return j.select("day", F.col("lines").cast("bigint"),
                    F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
                    (F.col("lines") - F.coalesce("parsed", F.lit(0))).cast("bigint").alias("rejected"),
                    F.coalesce("for_roster", F.lit(0)).cast("bigint").alias("for_roster"))


def unknown_subscribers(subscriptions: DataFrame, roster_names: DataFrame,
                        key: str = "tweet_id") -> DataFrame:
    """Customers that subscribe but are not on the roster (an anti-join), with their
    line count, distinct keys named, and first and last line times."""
    r = roster_names.select(F.col("customer").alias("_rc"))
    off = subscriptions.join(r, subscriptions["customer"] == r["_rc"], "left_anti")
    return (off.groupBy("customer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.count_distinct(key).cast("bigint").alias("tweets"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


BUCKET_ROWS = 1_000_000  # rows per bucket of the two-level running max


def _bucket_width(df: DataFrame, col: Column, rows_per_bucket: int) -> int:
    """Width of equal buckets over ``col`` so that buckets hold about ``rows_per_bucket``
    rows, and there are at least four per core. One row of statistics reaches the
    driver; the bucket table then has a known bound, max(4 x cores, rows / bucket)."""
    n, lo, hi = df.agg(F.count(F.lit(1)), F.min(col), F.max(col)).first()
    if not n:
        return 1
    buckets = max(4 * df.sparkSession.sparkContext.defaultParallelism,
                  -(-n // rows_per_bucket))
    return max(1, -(-(int(hi) - int(lo) + 1) // buckets))


def late_rows(impressions: DataFrame, lateness_us: int, ts: str = "ts",
              arrival: str = "ingest_ts", seq: str = "seq",
              bucket_us: int | None = None) -> DataFrame:
    """Rows a stream with the given lateness would discard, and by how much.

    In arrival order ``(arrival, seq)``, a row's watermark is the greatest ``ts`` among all
    rows strictly before it, minus the lateness; it is late when ``ts <= watermark``.

    The running maximum is computed in two levels so no task sees the whole stream: rows
    are bucketed by arrival time; a small table of per-bucket maxima gives, by a running
    max over buckets, the maximum of everything before each bucket; a window inside each
    bucket adds the rows before the current one. A bucket spans ``bucket_us`` of arrival
    time, by default so much that it holds about a million rows.
    """
    width = bucket_us or _bucket_width(impressions, F.unix_micros(F.col(arrival)), BUCKET_ROWS)
    b = F.floor(F.unix_micros(F.col(arrival)) / F.lit(width)).cast("bigint")
    rows = impressions.withColumn("_b", b).withColumn("_t", F.unix_micros(F.col(ts)))
    per_bucket = rows.groupBy("_b").agg(F.max("_t").alias("_bm"))
    # the running max over buckets touches one row per bucket, not per impression
    before = per_bucket.select(
        F.col("_b").alias("_pb"),
        F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev"))
    w_in = (Window.partitionBy("_b").orderBy(F.col(arrival), F.col(seq))
            .rowsBetween(Window.unboundedPreceding, -1))
    within = rows.withColumn("_in", F.max("_t").over(w_in))
    j = within.join(before, within["_b"] == before["_pb"], "left")
    hi = F.greatest(F.col("_in"), F.col("_prev"))
    wm = hi - F.lit(lateness_us)
    out = j.withColumn("_wm", wm).where(F.col("_wm").isNotNull() & (F.col("_t") <= F.col("_wm")))
    return out.select(seq, "tweet_id", ts, arrival,
                      F.timestamp_micros(F.col("_wm")).alias("watermark"),
                      F.floor((F.col("_wm") - F.col("_t")) / 1000).cast("bigint").alias("behind_ms"))


def survival_by_period(impressions: DataFrame, kept: DataFrame, unit: str = "hour",
                       ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Per period of event time: impressions (distinct seqs), kept, and the share kept.

    ``impressions`` must count once per seq. Two partial aggregations over the period,
    joined on the (small) period table.
    """
    period = F.date_trunc(unit, F.col(ts)).alias(unit)
    arrived = impressions.groupBy(period).agg(F.count(F.lit(1)).alias("impressions"))
    k = kept.groupBy(F.date_trunc(unit, F.col(ts)).alias("_p")).agg(
        F.count(F.lit(1)).alias("kept"))
    j = arrived.join(k, arrived[unit] == k["_p"], "left")
    kept_n = F.coalesce(F.col("kept"), F.lit(0))
    return j.select(unit, F.col("impressions").cast("bigint"), kept_n.cast("bigint").alias("kept"),
                    (kept_n / F.col("impressions")).cast("double").alias("survival"))


def out_of_order_lines(lines: DataFrame, seq: str = "seq", ts: str = "ts",
                       bucket_seqs: int | None = None) -> DataFrame:
    """Feed lines received out of order: in arrival (``seq``) order, lines whose ``ts`` is
    older than the greatest ``ts`` of the lines before them, with that greatest ``ts``
    and the gap in milliseconds. The gap sizes the lateness a feed stream needs.

    The running maximum is two-level, as in ``late_rows``: buckets of consecutive seqs
    sized from the row count, a running max over the small bucket table, and a window inside each bucket.
    """
    present = lines.where(F.col(seq).isNotNull())
    width = bucket_seqs or _bucket_width(present, F.col(seq), BUCKET_ROWS)
    rows = (present
            .withColumn("_b", F.floor(F.col(seq) / F.lit(width)).cast("bigint"))
            .withColumn("_t", F.unix_micros(F.col(ts))))
    per_bucket = rows.groupBy("_b").agg(F.max("_t").alias("_bm"))
    before = per_bucket.select(
        F.col("_b").alias("_pb"),
        F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev"))
    w_in = Window.partitionBy("_b").orderBy(F.col(seq)).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in", F.max("_t").over(w_in))
    j = within.join(before, within["_b"] == before["_pb"], "left")
    hi = F.greatest(F.col("_in"), F.col("_prev"))
    out = j.withColumn("_hi", hi).where(F.col("_t") < F.col("_hi"))
    return out.select(seq, ts, F.timestamp_micros(F.col("_hi")).alias("newest_before"),
                      F.floor((F.col("_hi") - F.col("_t")) / 1000).cast("bigint").alias("behind_ms"))
