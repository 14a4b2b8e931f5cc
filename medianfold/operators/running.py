"""Exact running median, count and total per key, in arrival order.

For every row, the statistics cover all rows of the same key whose order value is not greater
than its own. Spark's window `percentile` gives the right median but costs rows x distinct values
per key, and `median` is refused over a running frame, so the median is computed by one ordered
pass with two heaps (a max-heap of the lower half and a min-heap of the upper half).

Scale: a key may hold a third of all rows, and one task must never receive a whole key. Keys with
more than `chunk_rows` rows are therefore cut into chunks of about as many rows, consecutive in order,
and every chunk runs in its own task, in parallel. A chunk only needs to know about the rows of its key that
came before it through a *seed*:

* N0 and S0, the count and total of earlier rows (a prefix sum over per-chunk counts), and
* the earlier amounts whose ranks lie in the window [wlo, whi] around the middle. With m rows in
  the chunk, the middle rank moves by at most m/2, so any median the chunk can produce lies inside
  that window of about m+1 ranks; everything below or above it only matters as a count.

The seed window is found without gathering the key: per-key value buckets (quantile boundaries)
give cumulative bucket counts per chunk on a small grid, which pick the one or two buckets holding
the window; the exact earlier counts of each value in those buckets come from an as-of lookup over
per-chunk value histograms. All of these are aggregates over histograms, far smaller than the
rows, and every step is a regular distributed Spark operator.

The final pass unions seeds and rows, hash-partitions by (key, chunk), sorts within partitions and
runs `mapInPandas` over the sorted stream, resetting state when the (key, chunk) changes. Each
task holds only the heaps of its current chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from heapq import heappop, heappush
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medianfold.functions import exprs as X

DEFAULT_CHUNK_ROWS = 2_000_000
DEFAULT_BUCKETS = 256

_ORD, _VAL, _CH, _KIND = "_rs_ord", "_rs_val", "_rs_chunk", "_rs_kind"
_CNT, _EXCL, _N0, _S0, _WLO, _WHI = "_rs_cnt", "_rs_excl", "_rs_n0", "_rs_s0", "_rs_wlo", "_rs_whi"
_MED2, _LO, _N, _TOT = "_rs_med2", "_rs_lo", "_rs_n", "_rs_tot"
_SEED, _DATA = 1, 2


def running_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    amount: str = "amount",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    buckets: int = DEFAULT_BUCKETS,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Add running statistics to every row of `df`.

    `df` holds the key columns, an order column (BIGINT, unique within a key), an amount
    (DECIMAL(38,2)) and any other columns, which are carried through. Adds: med2 (twice the exact
    running median, in cents), lo_mid (the lower middle amount, in cents), n (running count) and
    total (exact running sum, DECIMAL(38,2)). Key values must not be null.

    Figures are whole numbers of cents, kept in 64 bits while the sum of all absolute amounts fits them
    and as decimals beyond.

    `prior`, when given, is the value histogram of rows that came before all of `df`: the key
    columns, `value` (cents) and `count`. The statistics then continue from it, as if
    those rows had been part of the input; see `value_histogram`.
    """
    keys = list(keys)
    if chunk_rows < 1 or buckets < 2:
        raise ValueError("chunk_rows must be >= 1 and buckets >= 2")
    carry = [c for c in df.columns if c not in keys and c not in (order, amount)]
    kind = cents_type(df, amount, prior)
    if prior is not None:
        prior = prior.withColumn("value", F.col("value").cast(kind))
    base = df.select(*keys, F.col(order).cast("bigint").alias(_ORD),
                     X.cents(amount).cast(kind).alias(_VAL), *carry)

    key_stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rs_rows"))
    nch = F.ceil(F.col("_rs_rows") / F.lit(chunk_rows)).cast("int").alias("_rs_nch")
    if prior is None:
        # Only keys too large for one task are cut; at most rows / chunk_rows of them.
        hot = key_stats.where(F.col("_rs_rows") > F.lit(chunk_rows)).select(*keys, nch)
        seeded = hot.limit(1).count() > 0
    else:
        # Every key continues from the stored histogram, so every key takes a seed.
        hot = key_stats.select(*keys, nch)
        seeded = True
        # When every key's new rows fit one chunk, each seed is read straight off the stored
        # histogram; the bucket machinery is only needed for chunks after the first.
        direct = hot.where(F.col("_rs_nch") > 1).limit(1).count() == 0
    offset = 0 if prior is None else 1

    seed_cols = [_CNT, _EXCL, _N0, _S0, _WLO, _WHI]
    no_seed = [F.lit(None).cast(kind if c == _S0 else "bigint").alias(c) for c in seed_cols]
    if not seeded:
        tagged = base.withColumn(_CH, F.lit(0))
        stream = tagged.select(*keys, _CH, F.lit(_DATA).alias(_KIND), _ORD, _VAL,
                               *no_seed, *carry)
    else:
        tagged = _assign_chunks(base, hot, keys, chunk_rows, offset)
        seeds = _prior_seeds(key_stats, prior, keys) if prior is not None and direct else _seeds(
            tagged, hot, keys, buckets, prior)
        rows = tagged.select(*keys, _CH, F.lit(_DATA).alias(_KIND), _ORD, _VAL,
                             *no_seed, *carry)
        seed_rows = seeds.select(*keys, _CH, F.lit(_SEED).alias(_KIND),
                                 F.lit(None).cast("bigint").alias(_ORD), _VAL, *seed_cols,
                                 *[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in carry])
        stream = rows.unionByName(seed_rows)

    in_schema = stream.schema
    out_schema = T.StructType(
        [in_schema[c] for c in keys]
        + [T.StructField(_ORD, T.LongType(), True)]
        + [in_schema[c] for c in carry]
        + [T.StructField(c, T.LongType() if c == _N else in_schema[_VAL].dataType, True) for c in (_MED2, _LO, _N, _TOT)]
    )
    ordered = stream.repartition(*keys, _CH).sortWithinPartitions(*keys, _CH, _KIND, _ORD)
    result = ordered.mapInPandas(partial(_running_pass, keys=keys, carry=carry, wide=kind != "bigint"), out_schema)
    return result.select(
        *keys,
        F.col(_ORD).alias(order),
        *carry,
        F.col(_MED2).alias("med2"),
        F.col(_LO).alias("lo_mid"),
        F.col(_N).alias("n"),
        X.cents_to_amount(_TOT).alias("total"),
    )


def cents_type(df: DataFrame, amount: str, prior: DataFrame | None = None) -> str:
    """The type that holds every amount, total and sum of two amounts in cents: BIGINT if it can."""
    sizes = df.select(F.abs(X.cents(amount)).alias("size"))
    if prior is not None:
        sizes = sizes.unionByName(prior.select((F.abs("value") * F.col("count")).cast(X.CENTS_TYPE).alias("size")))
    fits = sizes.agg(F.coalesce(F.try_sum("size") < 2**61, F.count(F.lit(1)) == 0)).first()[0]
    return "bigint" if fits else X.CENTS_TYPE


def _assign_chunks(base: DataFrame, hot: DataFrame, keys: list[str], chunk_rows: int, offset: int) -> DataFrame:
    """Chunk number per row: the rows of a key in `hot` are cut into chunks numbered from `offset`;
    other keys are chunk 0.

    Rows are counted per narrow block of order values. These are unique within a key, so a block holds
    no more rows than it is wide, and a chunk, made of neighbouring blocks, at most `chunk_rows` and one
    block more, whatever gaps the order has."""
    blocked = base.withColumn("_rs_block", F.floor(F.col(_ORD) / F.lit(max(1, chunk_rows // 16))))
    sizes = blocked.join(hot.select(*keys), keys, "left_semi").groupBy(*keys, "_rs_block").agg(
        F.count(F.lit(1)).alias("_rs_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_rs_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rs_rows").over(earlier), F.lit(0))
    cuts = sizes.select(*keys, "_rs_block", (F.floor(before / F.lit(chunk_rows)) + offset).cast("int").alias("_rs_cut"))
    return (blocked.join(cuts, [*keys, "_rs_block"], "left")
            .withColumn(_CH, F.coalesce("_rs_cut", F.lit(0))).withColumn("_rs_hot", F.col("_rs_cut").isNotNull())
            .drop("_rs_block", "_rs_cut"))


def _seeds(tagged: DataFrame, hot: DataFrame, keys: list[str], buckets: int,
           prior: DataFrame | None) -> DataFrame:
    """Seed rows for every chunk that has earlier rows of its key: (keys, chunk, value, count of
    earlier rows with that value, rows in earlier buckets, N0, S0, wlo, whi)."""
    hot_rows = tagged.where(F.col("_rs_hot"))

    # Prefix count and total of the earlier chunks of the same key, and the rank window.
    sizes = hot_rows.groupBy(*keys, _CH).agg(F.count(F.lit(1)).alias("_rs_m"), F.sum(_VAL).alias("_rs_sv"))
    hist = hot_rows.groupBy(*keys, _CH, _VAL).agg(F.count(F.lit(1)).alias("_rs_c"))
    if prior is not None:
        # The stored histogram is chunk 0 of every key that has new rows.
        before_load = prior.join(hot.select(*keys), keys).select(
            *keys, F.lit(0).alias(_CH), F.col("value").alias(_VAL), F.col("count").alias("_rs_c")
        )
        hist = hist.unionByName(before_load)
        sizes = sizes.unionByName(before_load.groupBy(*keys, _CH).agg(
            F.sum("_rs_c").alias("_rs_m"), F.sum(F.col(_VAL) * F.col("_rs_c")).alias("_rs_sv")))
    before = Window.partitionBy(*keys).orderBy(_CH).rowsBetween(Window.unboundedPreceding, -1)
    n0 = F.coalesce(F.sum("_rs_m").over(before), F.lit(0)).cast("bigint")
    s0 = F.coalesce(F.sum("_rs_sv").over(before), F.lit(0)).cast(tagged.schema[_VAL].dataType)
    prefix = sizes.select(*keys, _CH, "_rs_m", n0.alias(_N0), s0.alias(_S0))
    m = F.col("_rs_m")
    prefix = prefix.select(
        *keys, _CH, _N0, _S0,
        F.greatest(F.lit(1), F.floor((F.col(_N0) + m + 1) / 2) - m).cast("bigint").alias(_WLO),
        F.least(F.col(_N0), F.floor((F.col(_N0) + m) / 2) + 1).cast("bigint").alias(_WHI),
    ).where(F.col(_N0) > 0)

    # Value histogram per chunk, and per-key bucket boundaries: quantiles of the key's amounts.
    # They only decide how much is fetched, never the result, but every task must see the same
    # ones, so they are exact (deterministic when a stage is recomputed), computed from the
    # histogram with its counts as frequencies: memory per distinct amount, not per row.
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*keys).agg(
        F.percentile(F.col(_VAL), F.array(*[F.lit(p) for p in probs]), F.col("_rs_c")).alias("_rs_bounds")
    )
    hist = hist.join(bounds, keys).select(
        *keys, _CH, _VAL, "_rs_c",
        X.count_below(F.col(_VAL), F.col("_rs_bounds"), buckets - 1).alias("_rs_b"),
    )

    # Cumulative bucket counts of earlier chunks on a dense (chunk, bucket) grid per hot key.
    bcounts = hist.groupBy(*keys, _CH, "_rs_b").agg(F.sum("_rs_c").alias("_rs_bc"))
    last_chunk = F.col("_rs_nch") - F.lit(1 if prior is None else 0)
    grid = hot.select(*keys, F.explode(F.sequence(F.lit(0), last_chunk)).alias(_CH)).select(
        *keys, _CH, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_rs_b")
    )
    g = grid.join(bcounts, [*keys, _CH, "_rs_b"], "left").fillna(0, ["_rs_bc"])
    earlier = Window.partitionBy(*keys, "_rs_b").orderBy(_CH).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_rs_cb", F.coalesce(F.sum("_rs_bc").over(earlier), F.lit(0)))
    upto = Window.partitionBy(*keys, _CH).orderBy("_rs_b").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_rs_cum", F.sum("_rs_cb").over(upto)).withColumn(_EXCL, F.col("_rs_cum") - F.col("_rs_cb"))
    wanted = g.join(prefix, [*keys, _CH]).where(
        (F.col("_rs_cb") > 0) & (F.col(_EXCL) < F.col(_WHI)) & (F.col("_rs_cum") >= F.col(_WLO))
    ).select(*keys, _CH, "_rs_b", _EXCL)

    # Earlier count of each value in the wanted buckets: an as-of lookup of the running count
    # of (key, bucket, value) at the chunk before.
    per_value = Window.partitionBy(*keys, "_rs_b", _VAL).orderBy(_CH).rowsBetween(Window.unboundedPreceding, 0)
    running = hist.select(*keys, "_rs_b", _VAL, _CH, F.lit(1).alias("_rs_k"),
                          F.sum("_rs_c").over(per_value).alias("_rs_cv"),
                          F.lit(None).cast("bigint").alias(_EXCL))
    values = hist.select(*keys, "_rs_b", _VAL).distinct()
    asks = wanted.join(values, [*keys, "_rs_b"]).select(
        *keys, "_rs_b", _VAL, _CH, F.lit(0).alias("_rs_k"), F.lit(None).cast("bigint").alias("_rs_cv"), _EXCL
    )
    lookup = Window.partitionBy(*keys, "_rs_b", _VAL).orderBy(_CH, "_rs_k").rowsBetween(Window.unboundedPreceding, 0)
    found = running.unionByName(asks).withColumn("_rs_prior", F.last("_rs_cv", ignorenulls=True).over(lookup))
    found = found.where((F.col("_rs_k") == 0) & (F.col("_rs_prior") > 0))
    return found.select(*keys, _CH, _VAL, F.col("_rs_prior").alias(_CNT), _EXCL).join(prefix, [*keys, _CH])


def _prior_seeds(key_stats: DataFrame, prior: DataFrame, keys: list[str]) -> DataFrame:
    """Seeds for the single chunk (number 1) of each key continuing from the stored histogram:
    the histogram's values whose ranks overlap the chunk's window, found with a running count
    over the key's distinct values."""
    totals = prior.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias(_N0), F.sum(F.col("value") * F.col("count")).cast(prior.schema["value"].dataType).alias(_S0))
    m = F.col("_rs_rows")
    win = key_stats.join(totals, keys).select(
        *keys, _N0, _S0,
        F.greatest(F.lit(1), F.floor((F.col(_N0) + m + 1) / 2) - m).cast("bigint").alias(_WLO),
        F.least(F.col(_N0), F.floor((F.col(_N0) + m) / 2) + 1).cast("bigint").alias(_WHI),
    )
    upto = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = prior.join(key_stats.select(*keys), keys, "left_semi").select(
        *keys, F.col("value").alias(_VAL), F.col("count").alias(_CNT),
        F.sum("count").over(upto).alias("_rs_cum"))
    ranked = ranked.withColumn(_EXCL, F.col("_rs_cum") - F.col(_CNT))
    return ranked.join(win, keys).where(
        (F.col(_EXCL) < F.col(_WHI)) & (F.col("_rs_cum") >= F.col(_WLO))
    ).select(*keys, F.lit(1).alias(_CH), _VAL, _CNT, _EXCL, _N0, _S0, _WLO, _WHI)


class _Chunk:
    """Two-heap state of one (key, chunk), seeded with the explicit middle of earlier rows."""

    __slots__ = ("lo", "hi", "nlo", "n", "total", "seeds", "n0", "s0", "wlo", "whi", "ready")

    def __init__(self):
        self.lo: list[int] = []  # lower half, negated (max-heap)
        self.hi: list[int] = []  # upper half (min-heap)
        self.nlo = 0  # size of the lower half, rows below the seed window included
        self.n = 0
        self.total = 0
        self.seeds: list[tuple[int, int, int]] = []
        self.n0 = self.s0 = self.wlo = self.whi = 0
        self.ready = False

    def start(self):
        self.ready = True
        if not self.seeds:
            return
        vals = sorted(self.seeds)
        below = min(s[2] for s in vals)
        explicit: list[int] = []
        rank = below + 1
        for v, c, _ in vals:
            a, b = max(rank, self.wlo), min(rank + c - 1, self.whi)
            if b >= a:
                explicit.extend([v] * (b - a + 1))
            rank += c
        if len(explicit) != self.whi - self.wlo + 1:
            raise RuntimeError("running median seed does not cover its rank window")
        n_lower = (self.n0 + 1) // 2
        k = n_lower - (self.wlo - 1)
        self.lo = sorted(-v for v in explicit[:k])  # a sorted list is a valid heap
        self.hi = explicit[k:]  # already sorted, a valid heap
        self.nlo = n_lower
        self.n = self.n0
        self.total = self.s0

    def feed(self, values: list[int]):
        lo, hi = self.lo, self.hi
        n, nlo = self.n, self.nlo
        med2 = [0] * len(values)
        low = [0] * len(values)
        for i, x in enumerate(values):
            n += 1
            if lo and x <= -lo[0]:
                heappush(lo, -x)
                nlo += 1
            else:
                heappush(hi, x)
            target = (n + 1) >> 1
            if nlo > target:
                heappush(hi, -heappop(lo))
                nlo -= 1
            elif nlo < target:
                heappush(lo, -heappop(hi))
                nlo += 1
            m = -lo[0]
            low[i] = m
            med2[i] = 2 * m if n & 1 else m + hi[0]
        first = self.n + 1
        self.n, self.nlo = n, nlo
        totals = list(accumulate(values, initial=self.total))
        self.total = totals[-1]
        return med2, low, np.arange(first, n + 1, dtype=np.int64), totals[1:]


def _running_pass(batches, keys: list[str], carry: list[str], wide: bool):
    """The ordered pass: rows arrive sorted by (key, chunk, kind, order). Seed rows of a chunk
    come first and set up its heaps; then every data row is inserted and its figures emitted."""
    gcols = [*keys, _CH]
    last_key = None
    st: _Chunk | None = None
    ready = False
    lo: list[int] = []
    hi: list[int] = []
    nlo = n = total = 0
    for pdf in batches:
        size = len(pdf)
        if size == 0:
            continue
        gk = list(zip(*[pdf[c].tolist() for c in gcols]))
        kinds = pdf[_KIND].tolist()
        vals = pdf[_VAL].tolist()
        if _SEED in kinds:
            cnt, excl = pdf[_CNT].tolist(), pdf[_EXCL].tolist()
            n0s, s0s = pdf[_N0].tolist(), pdf[_S0].tolist()
            wlos, whis = pdf[_WLO].tolist(), pdf[_WHI].tolist()
        out_idx: list[int] = []
        med2_out: list[int] = []
        low_out: list[int] = []
        n_out: list[int] = []
        tot_out: list[int] = []
        for i in range(size):
            key = gk[i]
            if key != last_key:
                last_key, st, ready = key, _Chunk(), False
            if kinds[i] == _SEED:
                if ready:
                    raise RuntimeError("seed rows arrived after data rows")
                if not st.seeds:
                    st.n0, st.s0 = int(n0s[i]), int(s0s[i])
                    st.wlo, st.whi = int(wlos[i]), int(whis[i])
                st.seeds.append((int(vals[i]), int(cnt[i]), int(excl[i])))
                continue
            if not ready:
                st.start()
                lo, hi, nlo, n, total, ready = st.lo, st.hi, st.nlo, st.n, st.total, True
            x = int(vals[i])
            n += 1
            total += x
            if lo and x <= -lo[0]:
                heappush(lo, -x)
                nlo += 1
            else:
                heappush(hi, x)
            target = (n + 1) >> 1
            if nlo > target:
                heappush(hi, -heappop(lo))
                nlo -= 1
            elif nlo < target:
                heappush(lo, -heappop(hi))
                nlo += 1
            m = -lo[0]
            out_idx.append(i)
            low_out.append(m)
            med2_out.append(2 * m if n & 1 else m + hi[0])
            n_out.append(n)
            tot_out.append(total)
        if not out_idx:
            continue
        out = pdf.iloc[out_idx][[*keys, _ORD, *carry]].reset_index(drop=True)
        out[_N] = np.asarray(n_out, dtype=np.int64)
        for name, figures in ((_MED2, med2_out), (_LO, low_out), (_TOT, tot_out)):
            out[name] = list(map(Decimal, figures)) if wide else np.asarray(figures, dtype=np.int64)
        yield out


def running_stats_from_state(amounts: list[int], values: np.ndarray, counts: np.ndarray, n0: int, s0: int):
    """Running statistics of `amounts` (cents, in arrival order) continuing a key whose
    earlier amounts are the sorted distinct `values` with `counts` (n0 rows, total s0 cents).
    Returns (med2, lo_mid, n, total). Used by the streaming operators, whose state holds the
    key's value histogram."""
    st = _Chunk()
    m = len(amounts)
    if n0 > 0:
        st.n0, st.s0 = n0, s0
        st.wlo, st.whi = max(1, (n0 + m + 1) // 2 - m), min(n0, (n0 + m) // 2 + 1)
        upto = counts.cumsum()
        first, last = upto.searchsorted([st.wlo, st.whi])
        below = int(upto[first] - counts[first])
        st.seeds = [(v, c, below) for v, c in zip(values[first:last + 1].tolist(), counts[first:last + 1].tolist())]
    st.start()
    return st.feed(amounts)


def value_histogram(df: DataFrame, keys: Sequence[str], amount: str = "amount",
                    prior: DataFrame | None = None) -> DataFrame:
    """The state a running statistic needs to continue later: per key, each distinct amount in
    cents (`value`) and how often it occurred (`count`). Merged with `prior` when given. Its size
    follows the distinct amounts per key, not the rows."""
    hist = df.groupBy(*keys, X.cents(amount).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    if prior is not None:
        hist = hist.unionByName(prior.select(*keys, "value", "count")).groupBy(*keys, "value").agg(
            F.sum("count").cast("bigint").alias("count"))
    return hist
