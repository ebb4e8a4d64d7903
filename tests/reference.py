import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["impressions", "subscription_lines", "roster", "saved_dedupe_state", "feed_arrivals"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def rows(df):
    return list(df.columns), Counter(tuple(norm(v) for v in r) for r in df.collect())
