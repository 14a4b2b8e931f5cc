"""End-to-end jobs: written text folders read back, resumed loads and merged deliveries equal a
single computation over everything."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from medianfold.plans import jobs as J
from medianfold.plans import reports as R
from medianfold.sources.records import read_feed
from tests.records import feed

# Made-up recipients and donors for the test; one name holds a quote and a pipe.
TEXT = """
C1|10001|01012017|10.50|
C1|10001|12312016|20|
C"2|10001|01012017|5|
C3|20002|01022017|-7|
C1|20002|01022017|100|
"""


def text_feed(spark):
    """The feed above, with the fourth recipient renamed to hold a pipe."""
    f = feed(spark, TEXT)
    return f.withColumn("cmte_id", F.when(F.col("seq") == 4, F.lit("C|3")).otherwise(F.col("cmte_id")))


def part_lines(folder: str) -> list[str]:
    """The lines of a written text folder, part files in name order."""
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_empty_report_still_written(spark):
    out = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    f = feed(spark, "C1|1|xx|5|\n")
    summary = {r["report"]: (r["rows"], r["total"]) for r in
               J.write_both_reports(spark, f, f"{out}/zip", f"{out}/date").collect()}
    assert summary == {"by_zip": (0, 0), "by_date": (0, 0)}
    assert spark.read.text(f"{out}/zip").count() == 0


def test_resumed_load_equals_one_pass(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    main, late = read_feed(spark, folder), read_feed(spark, folder, "late_contributions")
    out = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    J.load_zip_report(spark, main, f"{out}/report", f"{out}/s0", 0)
    resumed = J.load_zip_report(spark, late, f"{out}/report", f"{out}/s1", 1, prior_state=f"{out}/s0")
    late_seqs = late.select("seq")
    together = R.running_stats_by_zip(main.unionByName(late)).join(late_seqs, "seq", "left_semi").orderBy("seq")
    assert resumed.collect() == together.collect()


def test_upsert_equals_recomputation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    main, late = read_feed(spark, folder), read_feed(spark, folder, "late_contributions")
    store = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    J.merge_into_date_store(spark, main, store, 0)
    J.merge_into_date_store(spark, late, store, 1)
    merged = J.read_date_store(spark, store, changes_of=1).collect()
    again = R.stats_by_recipient_date(main.unionByName(late)).collect()
    assert [tuple(r)[:-1] for r in merged] == [tuple(r) for r in again]

    def groups(rows):
        return {(r["cmte_id"], r["transaction_dt"]) for r in rows}

    before, new = groups(R.stats_by_recipient_date(main).collect()), groups(R.stats_by_recipient_date(late).collect())
    kinds = {k: groups(r for r in merged if r["change"] == k) for k in ("inserted", "updated", "unchanged")}
    assert kinds == {"inserted": new - before, "updated": new & before, "unchanged": before - new}
    # The second load wrote the groups it touched and no others.
    assert spark.read.parquet(store).where("load = 1").count() == len(new)
    # The same load once more, as after a failure, changes nothing.
    J.merge_into_date_store(spark, late, store, 1)
    assert J.read_date_store(spark, store, changes_of=1).collect() == merged


def test_upsert_into_an_empty_store(spark):
    store = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    J.merge_into_date_store(spark, text_feed(spark).limit(0), store, 0)
    J.merge_into_date_store(spark, text_feed(spark), store, 1)
    rows = J.read_date_store(spark, store, changes_of=1).collect()
    assert len(rows) == 5 and {r["change"] for r in rows} == {"inserted"}


def test_job_from_raw_text_files(spark):
    # A seven-line delivery with made-up names and ids around the five used fields.
    sample = [
        ("C00629618", "90017", "01032017", "40", "H6CA34245"),
        ("C00177436", "300047357", "01312017", "384", ""),
        ("C00384818", "028956146", "01122017", "250", ""),
        ("C00177436", "307502818", "01312017", "230", ""),
        ("C00177436", "041051896", "01312017", "384", ""),
        ("C00384818", "028956146", "01122017", "333", ""),
        ("C00177436", "041051935", "01312017", "384", ""),
    ]
    lines = []
    for cmte, zip_code, day, amt, other in sample:
        f = ["N", "TER", "P", "200001010000000001", "15C", "IND", "DOE, JANE", "ANYTOWN", "CA", zip_code,
             "ACME", "ENGINEER", day, amt, other, "PR1", "1000001", "", "", "1000000000000000001"]
        lines.append("|".join([cmte] + f[:9] + [f[9]] + f[10:]))
    folder = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    with open(f"{folder}/itcont.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="raw-out-", dir="/tmp")
    J.write_both_reports_from_text(spark, f"{folder}/itcont.txt", f"{out}/zip", f"{out}/date")
    assert part_lines(f"{out}/zip") == [
        "C00177436|30004|384|1|384", "C00384818|02895|250|1|250", "C00177436|30750|230|1|230",
        "C00177436|04105|384|1|384", "C00384818|02895|292|2|583", "C00177436|04105|384|2|768",
    ]
    assert part_lines(f"{out}/date") == ["C00177436|01312017|384|4|1382", "C00384818|01122017|292|2|583"]
