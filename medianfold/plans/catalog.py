"""Named jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables (`contributions`,
`late_contributions`, `contribution_lines`, as parquet) and returns the job's result as a
DataFrame. Jobs that write output put it in a new folder inside the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medianfold.functions import exprs as X
from medianfold.operators import cleaning as C
from medianfold.plans import jobs as J
from medianfold.plans import reports as R
from medianfold.plans import zip_store as Z
from medianfold.session import run_folder
from medianfold.sources import delimited as D
from medianfold.sources.records import read_feed, read_lines


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "contributions")


def _late(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "late_contributions")


# Reports ----------------------------------------------------------------------------------------

def running_stats_by_zip(spark, folder):
    return R.running_stats_by_zip(_feed(spark, folder))


def running_stats_by_zip_half_up(spark, folder):
    return R.running_stats_by_zip(_feed(spark, folder), rounding="half_up")


def running_stats_by_recipient_zip(spark, folder):
    return R.running_stats_by_recipient_zip(_feed(spark, folder))


def running_stats_by_recipient(spark, folder):
    return R.running_stats_by_recipient(_feed(spark, folder))


def running_count(spark, folder):
    return R.running_component(_feed(spark, folder), "count")


def running_sum(spark, folder):
    return R.running_component(_feed(spark, folder), "sum")


def running_median(spark, folder):
    return R.running_component(_feed(spark, folder), "median")


def approx_running_median_by_zip(spark, folder):
    return R.approx_running_median_by_zip(_feed(spark, folder))


def stats_by_recipient_date(spark, folder):
    return R.stats_by_recipient_date(_feed(spark, folder))


def stats_by_recipient_date_half_up(spark, folder):
    return R.stats_by_recipient_date(_feed(spark, folder), rounding="half_up")


def stats_by_recipient_date_chronological(spark, folder):
    return R.stats_by_recipient_date(_feed(spark, folder), order="calendar")


def group_median(spark, folder):
    return R.group_component(_feed(spark, folder), "median")


def group_count(spark, folder):
    return R.group_component(_feed(spark, folder), "count")


def group_sum(spark, folder):
    return R.group_component(_feed(spark, folder), "sum")


def approx_group_median(spark, folder):
    return R.approx_group_median(_feed(spark, folder))


def stats_by_zip(spark, folder):
    return R.stats_by_zip(_feed(spark, folder))


def approx_stats_by_zip(spark, folder):
    return R.approx_stats_by_zip(_feed(spark, folder))


def stats_by_recipient(spark, folder):
    return R.stats_by_recipient(_feed(spark, folder))


def round_median(spark, folder):
    return R.round_median_by_zip(_feed(spark, folder))


def sort_arrival(spark, folder):
    return R.sort_arrival(_feed(spark, folder))


def sort_recipient_date(spark, folder):
    return R.sort_recipient_date(_feed(spark, folder), run_folder(spark, "sort_recipient_date"))


def sink_delimited(spark, folder):
    """The ZIP report as text files, in arrival order."""
    report = R.zip_report(C.clean_for_zip_report(_feed(spark, folder)), ordered=False)
    return J.write_report_text(R.zip_report_text(report), ["seq"], run_folder(spark, "zip_report_text"))


def write_date_report_text(spark, folder):
    """The date report as text files, by recipient and date text."""
    lines = R.date_report_text(R.stats_by_recipient_date(_feed(spark, folder)))
    return J.write_report_text(lines, ["cmte_id", "transaction_dt"], run_folder(spark, "date_report_text"))


# Cleaning ---------------------------------------------------------------------------------------

def clean_contributions(spark, folder):
    return C.clean_contributions(_feed(spark, folder))


def project_input(spark, folder):
    return C.project_input(_feed(spark, folder))


def filter_individual(spark, folder):
    return C.filter_individual(_feed(spark, folder))


def filter_recipient(spark, folder):
    return C.filter_recipient(_feed(spark, folder))


def filter_amount(spark, folder):
    return C.filter_amount(_feed(spark, folder))


def filter_zip(spark, folder):
    return C.filter_zip(_feed(spark, folder))


def filter_date(spark, folder):
    return C.filter_date(_feed(spark, folder))


def rejected_rows(spark, folder):
    """The quarantine is written to a table and returned as read back."""
    out = run_folder(spark, "rejected_rows")
    C.rejected_rows(_feed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cleaning_summary(spark, folder):
    return C.cleaning_summary(_feed(spark, folder))


def parse_amount(spark, folder):
    return _feed(spark, folder).select("seq", "transaction_amt", X.parse_amount("transaction_amt").alias("amount"))


def parse_date(spark, folder):
    return _feed(spark, folder).select("seq", "transaction_dt", X.parse_date("transaction_dt").alias("dt"))


def zip_prefix(spark, folder):
    return _feed(spark, folder).select("seq", "zip_code", X.zip_prefix("zip_code").alias("zip5"))


def format_date(spark, folder):
    return R.format_dates(_feed(spark, folder))


# Jobs -------------------------------------------------------------------------------------------

def write_both_reports(spark, folder):
    out = run_folder(spark, "write_both_reports")
    return J.write_both_reports(spark, _feed(spark, folder), f"{out}/by_zip", f"{out}/by_date")


def resume_running_stats_late(spark, folder):
    out = run_folder(spark, "resume_running_stats_late")
    J.load_zip_report(spark, _feed(spark, folder), f"{out}/report", f"{out}/state-0", load_no=0)
    return J.load_zip_report(spark, _late(spark, folder), f"{out}/report", f"{out}/state-1", load_no=1,
                             prior_state=f"{out}/state-0")


def backfill_zip_report(spark, folder):
    """Stores the ZIP report without one delivery, which then arrives late."""
    store, feed = run_folder(spark, "backfill_zip_report"), _feed(spark, folder)
    Z.merge_into_zip_store(spark, feed.where("batch_no <> 11"), store, load_no=0)
    Z.merge_into_zip_store(spark, feed.where("batch_no = 11"), store, load_no=1)
    return Z.read_zip_store(spark, store, changes_of=1)


def upsert_date_report(spark, folder):
    store = run_folder(spark, "upsert_date_report")
    J.merge_into_date_store(spark, _feed(spark, folder), store, load_no=0)
    J.merge_into_date_store(spark, _late(spark, folder), store, load_no=1)
    return J.read_date_store(spark, store, changes_of=1)


def union_batches(spark, folder):
    return J.union_batches(_feed(spark, folder), _late(spark, folder))


def repeated_deliveries(spark, folder):
    return J.repeated_deliveries(_feed(spark, folder))


def running_stats_all_deliveries(spark, folder):
    return J.running_stats_all_deliveries(_feed(spark, folder), _late(spark, folder))


# Raw lines --------------------------------------------------------------------------------------

def scan_delimited(spark, folder):
    return D.scan_delimited(read_lines(spark, folder))


def scan_arrival_order(spark, folder):
    return J.scan_arrival_order(read_lines(spark, folder))


def ingest_contribution_lines(spark, folder):
    out = run_folder(spark, "ingest_contribution_lines")
    return J.ingest_lines(spark, read_lines(spark, folder), f"{out}/records", f"{out}/quarantine")


def malformed_lines(spark, folder):
    return D.malformed_lines(read_lines(spark, folder))


def running_stats_from_lines(spark, folder):
    return J.running_stats_from_lines(read_lines(spark, folder))


def stats_by_recipient_date_from_lines(spark, folder):
    return J.stats_by_recipient_date_from_lines(read_lines(spark, folder))
