"""Figures of keys that hold very many rows, cut into small blocks here, against plain Python."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from medianfold.operators import running
from medianfold.operators.group_stats import group_stats, large_group_stats
from medianfold.operators.totals import running_totals


def _frame(spark, n=400):
    """Made-up amounts; one key holds most rows, and the order has large gaps."""
    rng = random.Random(9)
    rows, seq = [], 0
    for i in range(n):
        seq += rng.choice([1, 1, 1, 5, 1 << 33 if i % 90 == 0 else 2])
        rows.append((seq, rng.choice("aaaab"), Decimal(rng.choice([rng.randint(-90000, 90000), 500])).scaleb(-2)))
    return rows, spark.createDataFrame(rows, "seq long, k string, amount decimal(38,2)")


def test_medians_by_ranges(spark):
    rows, df = _frame(spark)
    of = defaultdict(list)
    for _, k, amount in rows:
        of[k].append(amount)
    got = {r.k: (r.med2, r.n, r.total) for r in large_group_stats(df, ["k"], width=700).collect()}
    assert got == {k: (2 * 100 * median(v), len(v), sum(v)) for k, v in of.items()}
    assert got == {r.k: (r.med2, r.n, r.total) for r in group_stats(df, ["k"]).collect()}


def test_running_totals(spark):
    rows, df = _frame(spark)
    n, total, want = Counter(), defaultdict(Decimal), {}
    for seq, k, amount in rows:
        n[k] += 1
        total[k] += amount
        want[seq] = (n[k], total[k])
    got = running_totals(df, ["k"], amount="amount", width=16)
    assert {r.seq: (r.n, r.total) for r in got.collect()} == want
    assert "Python" not in got._jdf.queryExecution().toString()


def test_chunks_hold_a_bounded_number_of_rows(spark):
    _, df = _frame(spark)
    base = df.select("k", F.col("seq").alias(running._ORD))
    hot = base.where("k = 'a'").select("k").distinct()
    chunks = running._assign_chunks(base, hot, ["k"], 32, 0).groupBy("k", running._CH).count().collect()
    assert max(r["count"] for r in chunks if r.k == "a") <= 34
    assert len([r for r in chunks if r.k == "b"]) == 1
