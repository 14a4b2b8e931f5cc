"""Approximate medians stay within their rank error; rendered text lines read back to the
report they came from."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from medianfold.functions import exprs as X
from medianfold.operators import cleaning as C
from medianfold.plans import catalog


def within_rank_error(amounts, value) -> bool:
    s = sorted(amounts)
    n = len(s)
    return any(s[k - 1] == value and abs(k - (n + 1) / 2) <= 0.01 * n + 1 for k in range(1, n + 1))


def test_approx_group_median(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clean = C.clean_for_date_report(catalog._feed(spark, folder)).select(
        "cmte_id", X.format_date("transaction_dt").alias("d"), "amount").collect()
    groups = defaultdict(list)
    for r in clean:
        groups[(r["cmte_id"], r["d"])].append(r["amount"])
    got = catalog.approx_group_median(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        amounts = groups[(r["cmte_id"], r["transaction_dt"])]
        assert r["num_trans"] == len(amounts) and r["total_amt"] == sum(amounts)
        assert within_rank_error(amounts, r["approx_median"])


def test_approx_running_median(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = C.clean_for_zip_report(catalog._feed(spark, folder)).orderBy("seq").collect()
    seen = defaultdict(list)
    want = {}
    for r in rows:
        seen[r["zip_code"]].append(r["amount"])
        want[r["seq"]] = list(seen[r["zip_code"]])
    for r in catalog.approx_running_median_by_zip(spark, folder).collect():
        assert r["num_zip_trans"] == len(want[r["seq"]])
        assert within_rank_error(want[r["seq"]], r["approx_med"])


def test_rendering_of_amounts(spark):
    df = spark.createDataFrame([("384.00",), ("10.50",), ("-7.25",), ("0.00",), ("1000.10",)], "a string")
    out = [r[0] for r in df.select(X.plain_decimal_text(F.col("a").cast("decimal(38,2)"))).collect()]
    assert out == ["384", "10.5", "-7.25", "0", "1000.1"]


def test_final_figures_are_the_last_running_figures(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    running = catalog.running_stats_by_zip(spark, folder).collect()
    last = {}
    for r in running:
        last[r["zip_code"]] = (r["run_med"], r["num_zip_trans"], r["total_zip_amt"])
    final = {r["zip_code"]: (r["median"], r["num_zip_trans"], r["total_zip_amt"])
             for r in catalog.stats_by_zip(spark, folder).collect()}
    assert final == last


def test_approx_stats_by_zip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    groups = defaultdict(list)
    for r in C.clean_for_zip_report(catalog._feed(spark, folder)).collect():
        groups[r["zip_code"]].append(r["amount"])
    got = catalog.approx_stats_by_zip(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        amounts = groups[r["zip_code"]]
        assert r["num_zip_trans"] == len(amounts) and r["total_zip_amt"] == sum(amounts)
        assert within_rank_error(amounts, r["approx_median"])


def test_cleaning_outcomes_cover_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = sum(r["rows"] for r in catalog.cleaning_summary(spark, folder).collect())
    assert total == catalog._feed(spark, folder).count()
