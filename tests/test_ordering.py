"""Ordered results that are computed once, and amounts beyond 64 bits."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from medianfold.operators.group_stats import group_stats, large_group_stats
from medianfold.operators.running import running_stats, value_histogram
from medianfold.plans import jobs as J
from medianfold.plans import reports as R
from tests.records import feed
from tests.test_running import brute, figures, frame


def _large_rows() -> list[tuple[str, int]]:
    """Made-up amounts in cents, some of them far beyond 64 bits."""
    rng = random.Random(6)
    huge = [10**22 + 1, -(10**22) - 3, 99999999999999999999_99, 2**50 + 1, 2**63, -(2**51) - 1]
    return [(rng.choice("AAB"), rng.choice([rng.randint(-500, 500), rng.choice(huge), rng.choice(huge)])) for _ in range(60)]


def test_running_figures_of_any_size(spark):
    rows = _large_rows()
    for chunk_rows in (5, 10**9):
        assert figures(running_stats(frame(spark, rows), ["k"], chunk_rows=chunk_rows, buckets=4)) == brute(rows)
    early, late = frame(spark, rows).where("seq <= 210"), frame(spark, rows).where("seq > 210")
    got = figures(running_stats(late, ["k"], prior=value_histogram(early, ["k"])))
    assert got == {s: v for s, v in brute(rows).items() if s > 30}


def test_group_figures_of_any_size(spark):
    for cut in range(1, 61, 7):
        rows, of = _large_rows()[:cut], defaultdict(list)
        for k, cents in rows:
            of[k].append(cents)
        want = {k: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2], len(v), sum(v)) for k, v in of.items()}
        for stats in (group_stats, large_group_stats):
            assert {r.k: (r.med2, r.n, int(r.total * 100)) for r in stats(frame(spark, rows), ["k"]).collect()} == want


def test_reports_of_any_size(spark):
    """A median that a BIGINT can't hold is null; counts and totals go on."""
    digits = "9999999999999999999999"
    f = feed(spark, f"C1|10001|01012017|{digits}.99|\nC1|10001|01012017|-{digits}.01|\nC1|10001|01012017|{'9' * 40}|\nC1|10001|01012017|7|")
    got = [(r.run_med, r.num_zip_trans, r.total_zip_amt) for r in R.running_stats_by_zip(f).collect()]
    assert got == [(None, 1, Decimal(digits + ".99")), (0, 2, Decimal("0.98")), (7, 3, Decimal("7.98"))]
    by_date = R.stats_by_recipient_date(f).collect()
    assert [(r.median, r.num_trans, r.total_amt) for r in by_date] == [(7, 3, Decimal("7.98"))]
    store = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    J.merge_into_date_store(spark, f.where("seq < 2"), store, 0)
    J.merge_into_date_store(spark, f.where("seq > 1"), store, 1)
    assert J.read_date_store(spark, store).collect() == by_date
