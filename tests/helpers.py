import datetime as dt

import pandas as pd

from tidepool.sources.tables import IMPRESSION_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    """An instant given as milliseconds after 2024-01-01 00:00 UTC."""
    return BASE + dt.timedelta(milliseconds=ms)


def impressions(spark, rows):
    """Rows of (tweet_id, ms, seq); ingest time equals event time, subtask 0."""
    data = [(seq, tid, at(ms), at(ms), 0) for tid, ms, seq in rows]
    return spark.createDataFrame(data, IMPRESSION_SCHEMA)


def model_dedupe(rows, ttl_ms, state=None):
    """Row-by-row model of the dedupe rule over (key, ms, seq) rows."""
    seen = {}
    for key, ms, seq in rows:
        seen.setdefault(seq, (key, ms, seq))
    last = dict(state or {})
    kept = []
    for key, ms, seq in sorted(seen.values(), key=lambda r: (r[1], r[2])):
        if key not in last or ms >= last[key] + ttl_ms:
            last[key] = ms
            kept.append(seq)
    return sorted(kept)


def kept_seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def as_pandas(df, cols):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=cols)
