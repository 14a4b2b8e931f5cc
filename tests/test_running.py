"""The running operator against a brute-force prefix median, for any chunking of hot keys,
with and without a stored histogram to continue from."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from medianfold.operators.running import running_stats, value_histogram

ROWS = st.lists(
    st.tuples(st.sampled_from(["A", "A", "A", "B", "C"]),
              st.one_of(st.sampled_from([100, 250, 0, -20]), st.integers(-50000, 50000))),
    min_size=1, max_size=60,
)


def brute(rows):
    seen: dict[str, list[int]] = {}
    out = {}
    for seq, (key, cents) in enumerate(rows, start=1):
        vals = seen.setdefault(key, [])
        vals.append(cents)
        s = sorted(vals)
        n = len(s)
        med2 = 2 * s[(n - 1) // 2] if n % 2 else s[n // 2 - 1] + s[n // 2]
        out[seq] = (med2, s[(n - 1) // 2], n, sum(vals))
    return out


def frame(spark, rows):
    data = [(seq * 7, key, Decimal(cents).scaleb(-2)) for seq, (key, cents) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, "seq long, k string, amount decimal(38,2)")


def figures(df):
    return {r["seq"] // 7: (r["med2"], r["lo_mid"], r["n"], int(r["total"] * 100)) for r in df.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, chunk_rows=st.sampled_from([1, 3, 10, 10**9]))
def test_matches_brute_force(spark, rows, chunk_rows):
    got = figures(running_stats(frame(spark, rows), ["k"], chunk_rows=chunk_rows, buckets=4))
    assert got == brute(rows)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, cut=st.integers(0, 60), chunk_rows=st.sampled_from([2, 10**9]))
def test_continues_from_histogram(spark, rows, cut, chunk_rows):
    cut = min(cut, len(rows))
    df = frame(spark, rows)
    early, late = df.where(f"seq <= {cut * 7}"), df.where(f"seq > {cut * 7}")
    got = figures(running_stats(late, ["k"], chunk_rows=chunk_rows, buckets=4,
                                prior=value_histogram(early, ["k"])))
    want = {s: v for s, v in brute(rows).items() if s > cut}
    assert got == want
