"""The two reports on small hand-made feeds, compared row by row and in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from medianfold.operators import cleaning as C
from medianfold.plans import reports as R
from tests.records import feed, pipe_rows

# A sample of seven delivered records, reduced to the five used fields.
SAMPLE = """
C00629618|90017|01032017|40|H6CA34245
C00177436|300047357|01312017|384|
C00384818|028956146|01122017|250|
C00177436|307502818|01312017|230|
C00177436|041051896|01312017|384|
C00384818|028956146|01122017|333|
C00177436|041051935|01312017|384|
"""

SAMPLE_ZIP = [
    "C00177436|30004|384|1|384",
    "C00384818|02895|250|1|250",
    "C00177436|30750|230|1|230",
    "C00177436|04105|384|1|384",
    "C00384818|02895|292|2|583",
    "C00177436|04105|384|2|768",
]
SAMPLE_DATE = ["C00177436|01312017|384|4|1382", "C00384818|01122017|292|2|583"]

# Edge cases: shared ZIPs, ties of the two middle values, year ends in text order, short and
# empty ZIPs, impossible and empty dates, rows that must be dropped, 'NA' as a value, leap day.
EDGES = """
C1|100011234|12312016|100|
C2|10001|01012017|101|
C1|10001|01012017|-50|
C1|1000|01012017|7|
C1||01012017|9|
C2|02895|02302017|3|
C2|02895||4|
|10001|01012017|999|
C1|10001|01012017|999|H1
C1|10001|01012017|999| 
C2|ABCDEF|01012017|0|
NA|99999|02292016|-2|
NA|99999|02292016|-3|
"""

EDGES_ZIP = [
    "C1|10001|100|1|100",
    "C2|10001|100|2|201",
    "C1|10001|100|3|151",
    "C2|02895|3|1|3",
    "C2|02895|4|2|7",
    "C2|ABCDE|0|1|0",
    "NA|99999|-2|1|-2",
    "NA|99999|-2|2|-5",
]
EDGES_DATE = [
    "C1|01012017|7|3|-34",
    "C1|12312016|100|1|100",
    "C2|01012017|50|2|101",
    "NA|02292016|-2|2|-5",
]
EDGES_ZIP_OPTIONS = [
    "C1|10001|100|1|100",
    "C2|10001|101|1|101",
    "C1|10001|25|2|50",
    "C2|02895|3|1|3",
    "C2|02895|4|2|7",
    "C2|ABCDE|0|1|0",
    "NA|99999|-2|1|-2",
    "NA|99999|-3|2|-5",
]
EDGES_DATE_OPTIONS = [
    "C1|12312016|100|1|100",
    "C1|01012017|7|3|-34",
    "C2|01012017|51|2|101",
    "NA|02292016|-3|2|-5",
]


def _zip(df):
    return df.drop("seq")


def test_sample_reports(spark):
    f = feed(spark, SAMPLE)
    assert pipe_rows(_zip(R.running_stats_by_zip(f))) == SAMPLE_ZIP
    assert pipe_rows(R.stats_by_recipient_date(f)) == SAMPLE_DATE


def test_edge_cases_default_rules(spark):
    f = feed(spark, EDGES)
    assert pipe_rows(_zip(R.running_stats_by_zip(f))) == EDGES_ZIP
    assert pipe_rows(R.stats_by_recipient_date(f)) == EDGES_DATE


def test_edge_cases_all_options(spark):
    f = feed(spark, EDGES)
    z = R.zip_report(C.clean_for_zip_report(f), keys=("cmte_id", "zip_code"), rounding="half_up")
    assert pipe_rows(_zip(z)) == EDGES_ZIP_OPTIONS
    d = R.stats_by_recipient_date(f, rounding="half_up", order="calendar")
    assert pipe_rows(d) == EDGES_DATE_OPTIONS


def test_hot_key_chunks_give_the_same_report(spark):
    f = feed(spark, EDGES + SAMPLE + EDGES)
    whole = R.running_stats_by_zip(f).collect()
    for chunk_rows in (1, 2, 3):
        assert R.running_stats_by_zip(f, chunk_rows=chunk_rows).collect() == whole


def test_empty_feed_keeps_schemas(spark):
    f = feed(spark, "|10001|01012017|5|\nC1|10001|01012017|5|X")
    z = R.running_stats_by_zip(f)
    d = R.stats_by_recipient_date(f)
    assert z.count() == 0 and d.count() == 0
    assert z.columns == ["seq", "cmte_id", "zip_code", "run_med", "num_zip_trans", "total_zip_amt"]
    assert d.columns == ["cmte_id", "transaction_dt", "median", "num_trans", "total_amt"]


def test_amount_and_date_edge_values(spark):
    rows = """
C1|10001|01311500|10.50|
C1|10001|01319999|250.0|
C1|10001|1312017|-0|
C1|10001|013120170|abc|
C1|10001|13012017|NaN|
C1|10001|01-31-2017| 5|
C1|10001|01010000|1,000|
C1|10001|02302017|$50|
"""
    f = feed(spark, rows)
    clean = C.clean_contributions(f).orderBy("seq").collect()
    assert [str(r["amount"]) for r in clean] == ["10.50", "250.00", "0.00"]
    assert [r["transaction_dt"] is not None for r in clean] == [True, True, False]
    reasons = {r["seq"]: r["reason"] for r in C.rejected_rows(f).collect()}
    assert reasons == {4: "bad_amount", 5: "bad_amount", 6: "bad_amount", 7: "bad_amount", 8: "bad_amount"}


def test_trailing_line_break_is_not_a_valid_amount_or_date(spark):
    f = feed(spark, "C1|10001|01012017|100|\nC1|10001|01012017|7|")
    f = f.withColumn("transaction_amt", F.when(F.col("seq") == 1, F.lit("100\n")).otherwise(F.col("transaction_amt")))
    f = f.withColumn("transaction_dt", F.when(F.col("seq") == 2, F.lit("01012017\n")).otherwise(F.col("transaction_dt")))
    clean = {r["seq"]: r for r in C.clean_contributions(f).collect()}
    assert set(clean) == {2} and clean[2]["transaction_dt"] is None
