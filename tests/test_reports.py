import random

from helpers import at
from tidepool.operators.reports import late_rows, out_of_order_lines
from tidepool.sources.tables import FEED_SCHEMA, IMPRESSION_SCHEMA


def brute_late(rows, lateness_ms):
    out, hi = {}, None
    for seq, ts, ing in sorted(rows, key=lambda r: (r[2], r[0])):
        if hi is not None and ts <= hi - lateness_ms:
            out[seq] = hi - lateness_ms - ts
        hi = ts if hi is None else max(hi, ts)
    return out


def test_late_rows_any_bucket_width(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(300):
        ing = seq * 1000
        ts = ing - (rnd.choice([0, 0, 0, 50, 120_000, 900_000]))
        rows.append((seq, ts, ing))
    df = spark.createDataFrame([(s, 1, at(t), at(i), 0) for s, t, i in rows], IMPRESSION_SCHEMA)
    want = brute_late(rows, 600_000)
    for width in (None, 1_000, 7_000_000, 10**12):
        got = late_rows(df, 600_000_000, bucket_us=width)
        assert {r.seq: r.behind_ms for r in got.collect()} == want


def test_out_of_order_lines_any_bucket(spark):
    rnd = random.Random(3)
    ts = [i * 100 - rnd.choice([0, 0, 0, 350]) for i in range(200)]
    df = spark.createDataFrame([(i, at(t), "x") for i, t in enumerate(ts)], FEED_SCHEMA)
    want = {}
    hi = None
    for i, t in enumerate(ts):
        if hi is not None and t < hi:
            want[i] = hi - t
        hi = t if hi is None else max(hi, t)
    for width in (None, 1, 13, 10**9):
        got = out_of_order_lines(df, bucket_seqs=width)
        assert {r.seq: r.behind_ms for r in got.collect()} == want
