"""Approximate running medians keep to their rank error; counts and totals are exact."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from decimal import Decimal

from medianfold.operators.approx_running import approx_running_median


def test_rank_error(spark):
    """A made-up key with most rows whose amounts rise and then fall, which moves its median all the time."""
    rng = random.Random(4)
    rows = [(i, "hot" if i % 8 else f"k{i % 40}", Decimal(min(i, 9000 - i) + rng.randrange(50) - 20)) for i in range(9000)]
    df = spark.createDataFrame(rows, "seq long, k string, amount decimal(38,2)")
    got = approx_running_median(df, ["k"])
    assert "Python" not in got._jdf.queryExecution().toString()
    figures = {r.seq: r for r in got.collect()}
    seen, total = defaultdict(list), defaultdict(Decimal)
    for seq, key, amount in rows:
        insort(seen[key], amount)
        total[key] += amount
        r, values = figures[seq], seen[key]
        n = len(values)
        low, high = bisect_left(values, r.approx_med) + 1, bisect_right(values, r.approx_med)
        middle, allowed = (n + 1) / 2, 0.01 * n + 1
        assert (r.n, r.total) == (n, total[key]) and low <= high
        assert low - allowed <= middle <= high + allowed
