"""Time-limited dedupe: keep a row unless a row with the same key was *kept* less than
``ttl`` before it.

Per key, rows are taken in ``(ts, seq)`` order. A row is kept when it is the key's first,
or when its ``ts`` is at least ``ttl`` after the ``ts`` of the key's last *kept* row.
Dropped rows never extend the suppression, and a gap of exactly ``ttl`` keeps the row.
Rows that repeat a ``seq`` are redelivered copies and count once. A null key is one group.

This is a recurrence, not a window function: each decision depends on earlier
decisions. It runs as one sorted scan per partition (``mapInArrow``), vectorised with
numpy, carrying a single timestamp from one Arrow batch to the next.

Hot keys. A key can hold a large share of all rows, and one task must not process it
alone. Keys with more than ``chunk_rows`` rows are cut into time chunks of about
``chunk_rows`` rows each, and the chunks are spread over the cluster like separate keys.
The cuts follow the rows counted per second, so bursts are cut as well as quiet times.
A chunk's result depends on what came before it only through one value, the last kept
time entering it. A first, narrow pass (key, time and seq only, hot keys only) reduces
every hot chunk to a small step function "entry state -> exit state"; folding these
functions per key in chunk order gives each chunk its entry state. The fold is two-level
(runs of consecutive chunks are composed in parallel, then folded per key, then resolved
run by run), so no task holds all of a key's chunks. The final scan then starts every
chunk from that state, seeded by an extra row sorted ahead of the chunk.

The same seeding carries a restored state (``initial_state``) into the first chunk of
each key, which is how a run continues from the state a previous run saved.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import new_run_dir, ship_package

_T = "_dd_t"      # event time in microseconds
_Q = "_dd_q"      # tie-breaker (seq)
_B = "_dd_b"      # chunk number within its key (0 for keys that are not hot)
_S = "_dd_seed"   # 1 on a seed row that carries the entry state of a chunk
_C = "_dd_c"      # second of a hot key's row
_G = "_dd_g"      # run of consecutive chunks folded together

DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_FOLD_GROUP = 1024
NO_SEQ = -2**63   # stands for a null seq, which sorts first


def ttl_micros(ttl) -> int:
    """A TTL as whole microseconds; a number is read as milliseconds."""
    if isinstance(ttl, dt.timedelta):
        us = ttl // dt.timedelta(microseconds=1)
    else:
        us = int(round(float(ttl) * 1000))
    if us < 0:
        raise ValueError("ttl must not be negative")
    return int(us)


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    try:
        v = df.sparkSession.conf.get(key, None)
    except Exception:
        v = None
    return int(v) if v else default


# ---------------------------------------------------------------------------------------
# Vectorised kernels (run inside tasks)


def _next_kept(adj: np.ndarray, ttl: int) -> np.ndarray:
    """For each row, the index of the first later row at least ``ttl`` after it."""
    n = len(adj)
    nxt = np.searchsorted(adj, adj + ttl, side="left")
    return np.maximum(nxt, np.arange(1, n + 1))


def _same_as_previous(col: pa.Array) -> np.ndarray:
    """Row i equals row i-1 (nulls equal each other); length n-1."""
    a = col.slice(1)
    p = col.slice(0, len(col) - 1)
    eq = pc.fill_null(pc.equal(a, p), False)
    both = pc.and_(pc.is_null(a), pc.is_null(p))
    same = pc.or_(eq, both)
    if pa.types.is_floating(col.type):  # Spark groups NaN keys together
        same = pc.or_(same, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(p)), False))
    return same.to_numpy(zero_copy_only=False)


def _walk(adj: np.ndarray, ttl: int, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Indices kept when each segment's chain begins at ``starts[s]``."""
    nl = _next_kept(adj, ttl).tolist()
    keep: list[int] = []
    append = keep.append
    for i, e in zip(starts.tolist(), ends.tolist()):
        while i < e:
            append(i)
            i = nl[i]
    return keep


def _scan_kept(batches, keys: list[str], ttl: int, out_cols: list[str]):
    """The final sorted scan: yield the kept data rows of each chunk.

    Input rows arrive sorted by (keys, chunk, seed first, time, seq). A chunk starts from
    its seed's time when it has one, from nothing otherwise; a chunk that continues from
    the previous batch starts from the carried last kept time.
    """
    carry = None  # ((key values, chunk), last kept time or None, last data seq or None)
    for rb in batches:
        n = rb.num_rows
        if n == 0:
            continue
        t = rb.column(_T).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
        seed = rb.column(_S).to_numpy(zero_copy_only=False).astype(bool)
        q = pc.fill_null(rb.column(_Q), NO_SEQ).to_numpy(
            zero_copy_only=False).astype(np.int64, copy=False)
        b = rb.column(_B).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
        new = np.ones(n, dtype=bool)
        if n > 1:
            same = b[1:] == b[:-1]
            for k in keys:
                same &= _same_as_previous(rb.column(k))
            new[1:] = ~same
        first_ident = (tuple(rb.column(k)[0].as_py() for k in keys), int(b[0]))
        continues = carry is not None and carry[0] == first_ident
        seg = np.cumsum(new) - 1
        nseg = int(seg[-1]) + 1
        # entry state per segment: a seed row, or the carry for a continued chunk
        entry = np.zeros(nseg, dtype=np.int64)
        has_entry = np.zeros(nseg, dtype=bool)
        if seed.any():
            si = np.nonzero(seed)[0]
            entry[seg[si]] = t[si]
            has_entry[seg[si]] = True
        if continues and carry[1] is not None and not has_entry[0]:
            entry[0] = carry[1]
            has_entry[0] = True
        # redelivered copies sit next to their original; rows without a seq are no copies
        dup = np.zeros(n, dtype=bool)
        if n > 1:
            dup[1:] = (~new[1:]) & (q[1:] == q[:-1]) & (q[1:] != NO_SEQ) & (~seed[:-1]) & (~seed[1:])
        if continues and carry[2] is not None and not seed[0] and q[0] == carry[2] != NO_SEQ:
            dup[0] = True
        valid = (~seed) & (~dup)
        vi = np.nonzero(valid)[0]
        keep_idx = np.empty(0, dtype=np.int64)
        last_kept_t = None
        if len(vi):
            tv = t[vi]
            sv = seg[vi]
            seg_ids = np.arange(nseg)
            vstart = np.searchsorted(sv, seg_ids, side="left")
            vend = np.searchsorted(sv, seg_ids, side="right")
            tmin = int(tv.min())
            span = int(tv.max()) - tmin
            offset = span + ttl + 1
            if nseg * offset < (1 << 62):
                adj = sv.astype(np.int64) * offset + (tv - tmin)
                target = np.clip(entry + ttl - tmin, 0, span + 1)
                starts = np.where(
                    has_entry,
                    np.searchsorted(adj, seg_ids * offset + target, side="left"),
                    vstart)
                starts = np.minimum(np.maximum(starts, vstart), vend)
                keep = _walk(adj, ttl, starts, vend)
            else:  # extremely wide batches: one segment at a time
                keep = []
                for s_ in range(nseg):
                    lo, hi = int(vstart[s_]), int(vend[s_])
                    if lo == hi:
                        continue
                    part = tv[lo:hi] - tv[lo]
                    st = 0
                    if has_entry[s_]:
                        st = int(np.searchsorted(part, max(entry[s_] + ttl - tv[lo], 0),
                                                 side="left"))
                    keep.extend(lo + k for k in _walk(part, ttl, np.array([st]),
                                                      np.array([hi - lo])))
            keep_idx = np.asarray(keep, dtype=np.int64)
            if len(keep_idx):
                in_last = keep_idx[sv[keep_idx] == nseg - 1]
                if len(in_last):
                    last_kept_t = int(tv[in_last[-1]])
        if last_kept_t is None and has_entry[nseg - 1]:
            last_kept_t = int(entry[nseg - 1])
        last_data = np.nonzero((~seed) & (seg == nseg - 1))[0]
        if len(last_data):
            last_q = int(q[last_data[-1]])
        elif continues and nseg == 1:
            last_q = carry[2]
        else:
            last_q = None
        last_ident = (tuple(rb.column(k)[n - 1].as_py() for k in keys), int(b[n - 1]))
        carry = (last_ident, last_kept_t, last_q)
        if len(keep_idx):
            yield rb.take(pa.array(vi[keep_idx])).select(out_cols)


def _summarize_chunk(ttl: int, keys: list[str]):
    """Reduce one hot chunk to its step function: entry state -> exit state.

    Entering a chunk with last kept time ``L`` (always before the chunk's start), the
    first kept row is the first with ``ts >= L + ttl``; only rows in the chunk's first
    ``ttl`` (plus one) can be that row. From each such candidate the chain of kept rows
    is fixed, so the exit state is the chain's last row. Candidates whose chains end on
    the same row are merged, which usually leaves one entry.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.sort(pdf[_T].to_numpy(np.int64))
        n = len(t)
        nxt = _next_kept(t, ttl)
        idx = np.arange(n)
        par = np.where(nxt >= n, idx, nxt)
        while True:
            p2 = par[par]
            if np.array_equal(p2, par):
                break
            par = p2
        end_t = t[par]
        m = int(np.searchsorted(t, t[0] + ttl, side="left"))
        cand = idx[: min(m, n - 1) + 1]
        bounds = t[cand]
        ends = end_t[cand]
        last_of_run = np.r_[ends[1:] != ends[:-1], True]
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row[_B] = [int(pdf[_B].iloc[0])]
        row["first_t"] = [int(t[0])]
        row["bounds"] = [bounds[last_of_run].tolist()]
        row["ends"] = [ends[last_of_run].tolist()]
        return pd.DataFrame(row)
    return fn


def _resolve_entries(ttl: int, keys: list[str]):
    """Fold a hot key's chunk functions in chunk order; emit each chunk's entry state."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_B)
        init = pdf["_init"].iloc[0]
        last = None if pd.isna(init) else int(init)
        out_b, out_t = [], []
        for b, first_t, bounds, ends in zip(pdf[_B].tolist(), pdf["first_t"].tolist(),
                                            pdf["bounds"].tolist(), pdf["ends"].tolist()):
            if b > 0 and last is not None and last + ttl > first_t:
                out_b.append(int(b))
                out_t.append(int(last))
            if last is None:
                last = int(ends[0])
            else:
                j = int(np.searchsorted(np.asarray(bounds, dtype=np.int64), last + ttl,
                                        side="left"))
                if j < len(bounds):
                    last = int(ends[j])
        res = {k: [pdf[k].iloc[0]] * len(out_b) for k in keys}
        res[_B] = out_b
        res[_T] = out_t
        return pd.DataFrame(res)
    return fn


def _apply_step(fresh: int, bounds, ends, last, ttl: int):
    """Exit state of a chunk (or run of chunks) entered with last kept time ``last``."""
    if last is None:
        return int(fresh)
    j = int(np.searchsorted(np.asarray(bounds, dtype=np.int64), last + ttl, side="left"))
    return int(ends[j]) if j < len(bounds) else last


def _compose_group(ttl: int, keys: list[str], group: str):
    """Compose the step functions of consecutive chunks into one function.

    Applying chunk 1 then chunk 2 maps each piece of chunk 1 to chunk 2 applied to its
    exit time; the range where chunk 1 passes the state through unchanged takes chunk
    2's own pieces beyond chunk 1's. The result has the same form as a single chunk's.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_B)
        fresh, bounds, ends = None, None, None
        for b_list, e_list in zip(pdf["bounds"].tolist(), pdf["ends"].tolist()):
            b2 = [int(x) for x in b_list]
            e2 = [int(x) for x in e_list]
            if fresh is None:
                fresh, bounds, ends = e2[0], b2, e2
                continue
            fresh = _apply_step(e2[0], b2, e2, fresh, ttl)
            new_ends = [_apply_step(e2[0], b2, e2, e, ttl) for e in ends]
            tail = [(bb, ee) for bb, ee in zip(b2, e2) if bb > bounds[-1]]
            bounds = bounds + [bb for bb, _ in tail]
            ends = new_ends + [ee for _, ee in tail]
            keep = [i for i in range(len(ends)) if i == len(ends) - 1 or ends[i] != ends[i + 1]]
            bounds = [bounds[i] for i in keep]
            ends = [ends[i] for i in keep]
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row[group] = [int(pdf[group].iloc[0])]
        row["fresh"] = [int(fresh)]
        row["bounds"] = [bounds]
        row["ends"] = [ends]
        return pd.DataFrame(row)
    return fn


def _fold_groups(ttl: int, keys: list[str], group: str):
    """Fold a key's composed group functions in order: the entry state of each group."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(group)
        init = pdf["_init"].iloc[0]
        last = None if pd.isna(init) else int(init)
        gs, entries = [], []
        for g, fresh, bounds, ends in zip(pdf[group].tolist(), pdf["fresh"].tolist(),
                                          pdf["bounds"].tolist(), pdf["ends"].tolist()):
            gs.append(int(g))
            entries.append(last)
            last = _apply_step(fresh, bounds, ends, last, ttl)
        res = {k: [pdf[k].iloc[0]] * len(gs) for k in keys}
        res[group] = gs
        res["_init"] = pd.array(entries, dtype="Int64")
        return pd.DataFrame(res)
    return fn


# ---------------------------------------------------------------------------------------
# The operator


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], rkeys: list[str]):
    return reduce(lambda a, c: a & c,
                  [left[k].eqNullSafe(right[r]) for k, r in zip(keys, rkeys)])


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in a new folder of the shared storage, computed once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cut_into_chunks(hot: DataFrame, keys: list[str], ttl: int, chunk_rows: int) -> DataFrame:
    """Number the time chunks of hot keys' rows, about ``chunk_rows`` rows in each.

    With a positive TTL only the first of a key's rows at one instant can be kept, so the
    others go first. That bounds what a single second, the smallest chunk, can hold."""
    if ttl:
        row = F.struct(*[F.col(f"`{c}`") for c in hot.columns])
        first = F.min_by(row, F.coalesce(F.col(_Q), F.lit(NO_SEQ)))
        hot = hot.groupBy(*keys, _T).agg(first.alias("_dd_row")).select("_dd_row.*")
    hot = hot.withColumn(_C, F.expr(f"{_T} div 1000000"))
    ckeys = [f"_dd_ck{i}" for i in range(len(keys))]
    so_far = F.sum("_n").over(Window.partitionBy(*ckeys).orderBy("_dd_second")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seconds = (hot.groupBy(*[F.col(k).alias(c) for k, c in zip(keys, ckeys)],
                           F.col(_C).alias("_dd_second"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn(_B, F.floor((so_far - F.col("_n")) / F.lit(chunk_rows)).cast("bigint"))
               .drop("_n"))
    same = _null_safe_on(hot, seconds, keys, ckeys) & (hot[_C] == seconds["_dd_second"])
    return hot.join(seconds, same).drop(*ckeys, _C, "_dd_second")


def dedupe(df: DataFrame, keys, ttl, ts: str = "ts", seq: str = "seq",
           initial_state: DataFrame | None = None, state_ts: str = "last_kept",
           restored_at: dt.datetime | str | None = None,
           chunk_rows: int | None = None,
           fold_group: int = DEFAULT_FOLD_GROUP) -> DataFrame:
    """Keep the rows of ``df`` that survive the time-limited dedupe; columns unchanged.

    ``keys``: key column name(s). ``ttl``: a ``timedelta`` or milliseconds; zero keeps
    every row (copies aside), negative raises ``ValueError``. ``ts`` must be non-null.

    ``initial_state``: a table of ``keys`` and ``state_ts`` saved by an earlier run; a key
    in it starts with that last kept time, so even its first row is kept only at least
    ``ttl`` later. A null ``state_ts`` (a key saved without its time) counts as kept at
    ``restored_at``.

    ``chunk_rows`` (default: session setting ``tidepool.dedupe.chunkRows`` or one
    million) is the size above which a key is cut into time chunks. ``fold_group`` chunks
    are folded together at the first level of the chunk-state resolution. Hot keys are
    found, and their rows cut and written to the shared folder, when this function is
    called; the rest of the plan is lazy.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ttl_us = ttl_micros(ttl)
    ship_package(df.sparkSession)
    chunk_rows = chunk_rows or _conf_int(df, "tidepool.dedupe.chunkRows", DEFAULT_CHUNK_ROWS)
    cols = df.columns
    out_schema = df.schema

    base = (df.withColumn(_T, F.coalesce(F.unix_micros(F.col(ts)),
                                         F.raise_error(F.lit(f"dedupe: null {ts}"))))
              .withColumn(_Q, F.col(seq).cast("bigint")))

    # There is at most one hot key for every chunk_rows rows of input.
    hkeys = [f"_dd_hk{i}" for i in range(len(keys))]
    hot_keys = _written(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > F.lit(chunk_rows))
                        .select(*[F.col(k).alias(h) for k, h in zip(keys, hkeys)]), "hot-keys")

    init = None
    seeds = None
    if initial_state is not None:
        fill = (F.unix_micros(F.lit(restored_at).cast("timestamp")) if restored_at is not None
                else F.lit(None).cast("bigint"))
        init = (initial_state
                .select(*keys, F.coalesce(F.unix_micros(F.col(state_ts)), fill).alias("_init"))
                .where(F.col("_init").isNotNull()))
        # a restored state enters each key's first chunk as a seed row
        seeds = init.select(*keys, F.lit(0).cast("bigint").alias(_B), F.col("_init").alias(_T))

    if hot_keys.isEmpty():
        tagged = base.withColumn(_B, F.lit(0).cast("bigint"))
    else:
        is_hot = _null_safe_on(base, hot_keys, keys, hkeys)
        hot = _written(_cut_into_chunks(base.join(hot_keys, is_hot, "left_semi"), keys, ttl_us,
                                        chunk_rows), "hot-rows")
        tagged = (base.join(hot_keys, is_hot, "left_anti")
                  .withColumn(_B, F.lit(0).cast("bigint")).unionByName(hot))
        # Pass 1 (hot keys only, narrow rows): chunk summaries, folded per key into the
        # entry state of every later chunk.
        summary_schema = T.StructType(
            [out_schema[k] for k in keys]
            + [T.StructField(_B, T.LongType()), T.StructField("first_t", T.LongType()),
               T.StructField("bounds", T.ArrayType(T.LongType())),
               T.StructField("ends", T.ArrayType(T.LongType()))])
        summaries = (hot.select(*keys, _B, _T).groupBy(*keys, _B)
                     .applyInPandas(_summarize_chunk(ttl_us, keys), summary_schema))
        # Two-level fold, so no task holds all of a key's chunks: compose runs of
        # fold_group consecutive chunks, fold the composed functions per key, then
        # resolve the chunks of each run from its entry state.
        summaries = _written(summaries.withColumn(_G, F.floor(F.col(_B) / F.lit(fold_group))
                                                  .cast("bigint")), "chunk-summaries")
        key_fields = [out_schema[k] for k in keys]
        composed = summaries.groupBy(*keys, _G).applyInPandas(
            _compose_group(ttl_us, keys, _G),
            T.StructType(key_fields + [T.StructField(_G, T.LongType()),
                                       T.StructField("fresh", T.LongType()),
                                       T.StructField("bounds", T.ArrayType(T.LongType())),
                                       T.StructField("ends", T.ArrayType(T.LongType()))]))
        if init is not None:
            ik = [f"_dd_ik{i}" for i in range(len(keys))]
            init_r = init.select(*[F.col(k).alias(x) for k, x in zip(keys, ik)], "_init")
            composed = (composed.join(init_r, _null_safe_on(composed, init_r, keys, ik),
                                      "left").drop(*ik))
        else:
            composed = composed.withColumn("_init", F.lit(None).cast("bigint"))
        group_entries = composed.groupBy(*keys).applyInPandas(
            _fold_groups(ttl_us, keys, _G),
            T.StructType(key_fields + [T.StructField(_G, T.LongType()),
                                       T.StructField("_init", T.LongType())]))
        gk = [f"_dd_gk{i}" for i in range(len(keys))]
        ge = group_entries.select(*[F.col(k).alias(x) for k, x in zip(keys, gk)],
                                  F.col(_G).alias("_dd_gg"), "_init")
        on = _null_safe_on(summaries, ge, keys, gk) & (summaries[_G] == ge["_dd_gg"])
        with_entry = summaries.join(ge, on, "left").drop(*gk, "_dd_gg")
        entry_schema = T.StructType(key_fields + [T.StructField(_B, T.LongType()),
                                                  T.StructField(_T, T.LongType())])
        chunk_seeds = with_entry.groupBy(*keys, _G).applyInPandas(
            _resolve_entries(ttl_us, keys), entry_schema)
        seeds = chunk_seeds if seeds is None else seeds.unionByName(chunk_seeds)

    # Pass 2: one exchange on (key, chunk), seeds sorted ahead of their chunk, then the scan.
    data = tagged.select(*cols, _T, _Q, _B, F.lit(0).cast("int").alias(_S))
    allrows = data
    if seeds is not None:
        seed_rows = seeds.select(*keys, _B, _T, F.lit(None).cast("bigint").alias(_Q),
                                 F.lit(1).cast("int").alias(_S))
        allrows = data.unionByName(seed_rows, allowMissingColumns=True)
    ordered = (allrows.repartition(*keys, _B)
               .sortWithinPartitions(*keys, _B, F.desc(_S), _T, _Q))
    return ordered.mapInArrow(lambda it: _scan_kept(it, keys, ttl_us, cols), out_schema)


def dedupe_state(kept: DataFrame, keys, ttl, as_of, ts: str = "ts",
                 previous: DataFrame | None = None, state_ts: str = "last_kept") -> DataFrame:
    """The suppression state at ``as_of``: per key, the last kept time at or before it,
    for keys whose ``last kept + ttl`` is still after ``as_of``.

    ``kept`` are rows a dedupe kept; ``previous`` is an older state to carry forward for
    keys that kept nothing since. Its times count even after ``as_of``: a stream whose
    late rows are still to come is behind the state it was handed. A grouped ``max`` with partial aggregation.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ttl_us = ttl_micros(ttl)
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    cand = kept.where(F.col(ts) <= bound).select(*keys, F.col(ts).alias(state_ts))
    if previous is not None:
        cand = cand.unionByName(previous.select(*keys, state_ts))
    return (cand.groupBy(*keys).agg(F.max(state_ts).alias(state_ts))
            .where(F.unix_micros(F.col(state_ts)) + F.lit(ttl_us) > F.unix_micros(bound)))
