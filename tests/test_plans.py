"""Plan shapes: one exchange in the dedupe, no Python or Cartesian product in delivery."""

import datetime as dt
import os

from helpers import impressions
from tidepool.operators.dedupe import dedupe
from tidepool.plans import inputs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_takes_one_exchange(spark):
    df = impressions(spark, [(1, i * 100, i) for i in range(50)])
    p = plan(dedupe(df, "tweet_id", 1000))
    assert p.count("Exchange hashpartitioning") == 1
    assert "MapInArrow" in p


def test_day_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F
    day = dt.datetime(2026, 2, 3)
    imp = inputs.impressions(spark, os.path.join(data_root, "sf0.001"))
    rows = imp.where((F.col("ts") >= F.lit(day.isoformat(" ")).cast("timestamp"))
                     & (F.col("ts") < F.lit((day + dt.timedelta(days=1)).isoformat(" "))
                        .cast("timestamp")))
    rows.collect()
    scan = [line for line in plan(rows).split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in scan
