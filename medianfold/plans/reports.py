"""The two reports and their variants, as DataFrame plans over a contribution feed.

* ZIP report: for every clean contribution with a usable ZIP, in arrival order, the running
  median, count and total of its ZIP area so far. Recipients in one ZIP share its figures.
* Date report: per recipient and valid transaction date, the median, count and total, ordered by
  recipient and then date *text* (so 01012017 precedes 12312016), or by calendar date on request.

Medians are exact; ties of the two middle values are rounded half to even by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medianfold.functions import exprs as X
from medianfold.operators import cleaning as C
from medianfold.operators.approx_running import approx_running_median
from medianfold.operators.group_stats import approx_group_stats, group_stats, large_group_stats
from medianfold.operators.ordering import in_order, plan_ranges
from medianfold.operators.positions import dense_positions, ordered_positions
from medianfold.operators.running import DEFAULT_CHUNK_ROWS, cents_type, running_stats
from medianfold.operators.totals import running_totals


def _median(med2: str = "med2", rounding: str = "half_even"):
    return X.round_median(X.median_from_twice_cents(med2), rounding)


# ZIP report -------------------------------------------------------------------------------------

def running_by_key(clean: DataFrame, keys: Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   prior: DataFrame | None = None) -> DataFrame:
    """Running statistics over clean rows (seq, cmte_id, zip_code, amount, ...) per `keys`."""
    return running_stats(clean, keys, order="seq", amount="amount", chunk_rows=chunk_rows, prior=prior)


def zip_report(clean_zip: DataFrame, keys: Sequence[str] = ("zip_code",), rounding: str = "half_even",
               chunk_rows: int = DEFAULT_CHUNK_ROWS, prior: DataFrame | None = None,
               ordered: bool = True) -> DataFrame:
    """(seq, cmte_id, zip_code, run_med, num_zip_trans, total_zip_amt) from clean valid-ZIP rows,
    in seq order. `keys` may be ('cmte_id', 'zip_code') to keep figures per recipient and ZIP."""
    r = running_by_key(clean_zip, keys, chunk_rows, prior)
    out = r.select(
        "seq", "cmte_id", "zip_code",
        _median("med2", rounding).alias("run_med"),
        F.col("n").alias("num_zip_trans"),
        F.col("total").alias("total_zip_amt"),
    )
    return in_order(out, "seq", plan_ranges(clean_zip, "seq")) if ordered else out


def running_stats_by_zip(feed: DataFrame, rounding: str = "half_even",
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ZIP report of a feed."""
    return zip_report(C.clean_for_zip_report(feed), ("zip_code",), rounding, chunk_rows)


def running_stats_by_recipient_zip(feed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ZIP report with figures kept per recipient and ZIP together."""
    return zip_report(C.clean_for_zip_report(feed), ("cmte_id", "zip_code"), "half_even", chunk_rows)


def running_stats_by_recipient(feed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running median, count and total per recipient over every clean row, in seq order."""
    clean = C.clean_contributions(feed).select("seq", "cmte_id", "amount")
    r = running_stats(clean, ["cmte_id"], "seq", "amount", chunk_rows=chunk_rows)
    out = r.select(
        "seq", "cmte_id", _median().alias("run_med"), F.col("n").alias("num_trans"),
        F.col("total").alias("total_amt"),
    )
    return in_order(out, "seq", plan_ranges(clean, "seq"))


def running_component(feed: DataFrame, which: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One running figure of the ZIP report: 'count', 'sum' or 'median' (exact, unrounded)."""
    clean = C.clean_for_zip_report(feed)
    if which == "count":
        return running_totals(clean, ["zip_code"]).select("seq", "zip_code", F.col("n").alias("num_zip_trans"))
    if which == "sum":
        return running_totals(clean, ["zip_code"], amount="amount").select(
            "seq", "zip_code", F.col("total").alias("total_zip_amt"))
    if which == "median":
        r = running_by_key(clean, ["zip_code"], chunk_rows)
        return r.select("seq", "zip_code", X.median_from_twice_cents("med2").alias("run_med"))
    raise ValueError(which)


def approx_running_median_by_zip(feed: DataFrame) -> DataFrame:
    """ZIP report whose median is one of the ZIP's own amounts, its rank within about one percent of the
    middle. Amounts that 64 bits don't hold take the exact pass and give the lower middle amount."""
    clean = C.clean_for_zip_report(feed)
    if cents_type(clean, "amount") == "bigint":
        r = approx_running_median(clean, ["zip_code"])
    else:
        r = running_by_key(clean, ["zip_code"]).withColumn("approx_med", X.cents_to_amount("lo_mid"))
    out = r.select("seq", "cmte_id", "zip_code", "approx_med", F.col("n").alias("num_zip_trans"),
                   F.col("total").alias("total_zip_amt"))
    return in_order(out, "seq", plan_ranges(clean, "seq"))


def sort_arrival(feed: DataFrame) -> DataFrame:
    """Dense 1-based place of every ZIP-report row in seq order."""
    rows = C.clean_for_zip_report(feed).select("seq")
    return dense_positions(rows, None, "seq", "pos").select("seq", "pos")


def zip_report_text(report: DataFrame, *more: str) -> DataFrame:
    """(seq, line), with the columns `more`: each ZIP-report row rendered as a pipe-delimited line."""
    return report.select(
        *more, "seq",
        X.delimited_line("cmte_id", "zip_code", "run_med", "num_zip_trans",
                         X.plain_decimal_text("total_zip_amt")).alias("line"),
    )


# Per-key final figures --------------------------------------------------------------------------

def stats_by_zip(feed: DataFrame) -> DataFrame:
    """Final median, count and total per ZIP area: the last running figures of each ZIP."""
    g = large_group_stats(C.clean_for_zip_report(feed), ["zip_code"])
    return g.select("zip_code", _median().alias("median"), F.col("n").alias("num_zip_trans"),
                    F.col("total").alias("total_zip_amt"))


def approx_stats_by_zip(feed: DataFrame) -> DataFrame:
    g = approx_group_stats(C.clean_for_zip_report(feed), ["zip_code"])
    return g.select("zip_code", "approx_median", F.col("n").alias("num_zip_trans"),
                    F.col("total").alias("total_zip_amt"))


def round_median_by_zip(feed: DataFrame) -> DataFrame:
    """Per ZIP: the exact median and both roundings of it."""
    g = large_group_stats(C.clean_for_zip_report(feed), ["zip_code"])
    m = X.median_from_twice_cents("med2")
    return g.select("zip_code", m.alias("median"), X.round_median(m, "half_even").alias("med_even"),
                    X.round_median(m, "half_up").alias("med_half_up"))


def stats_by_recipient(feed: DataFrame) -> DataFrame:
    """Median, count and total per recipient over all clean rows, whatever their date or ZIP."""
    g = large_group_stats(C.clean_contributions(feed), ["cmte_id"])
    return g.select("cmte_id", _median().alias("median"), F.col("n").alias("num_trans"),
                    F.col("total").alias("total_amt"))


# Date report ------------------------------------------------------------------------------------

def date_groups(clean_date: DataFrame) -> DataFrame:
    """Grouped figures per (cmte_id, transaction_dt DATE): med2, n, total."""
    return group_stats(clean_date, ["cmte_id", "transaction_dt"])


def date_report(clean_date: DataFrame, rounding: str = "half_even", order: str = "text") -> DataFrame:
    """(cmte_id, transaction_dt MMddyyyy, median, num_trans, total_amt) ordered by recipient, then
    date text (`order='text'`) or calendar date (`order='calendar'`)."""
    g = date_groups(clean_date)
    out = g.select(
        "cmte_id", X.format_date("transaction_dt").alias("transaction_dt"),
        _median("med2", rounding).alias("median"), F.col("n").alias("num_trans"),
        F.col("total").alias("total_amt"), F.col("transaction_dt").alias("_day"),
    )
    if order == "text":
        out = out.orderBy("cmte_id", "transaction_dt")
    elif order == "calendar":
        out = out.orderBy("cmte_id", "_day")
    else:
        raise ValueError(f"unknown order {order!r}; use 'text' or 'calendar'")
    return out.drop("_day")


def stats_by_recipient_date(feed: DataFrame, rounding: str = "half_even", order: str = "text") -> DataFrame:
    return date_report(C.clean_for_date_report(feed), rounding, order)


def group_component(feed: DataFrame, which: str) -> DataFrame:
    """One figure of the date report per recipient and date: 'median' (exact, unrounded),
    'count' or 'sum'."""
    clean = C.clean_for_date_report(feed)
    keys = ["cmte_id", X.format_date("transaction_dt").alias("transaction_dt")]
    if which == "count":
        return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_trans"))
    if which == "sum":
        return clean.groupBy(*keys).agg(F.sum("amount").cast(X.AMOUNT_TYPE).alias("total_amt"))
    if which == "median":
        g = date_groups(clean)
        return g.select("cmte_id", X.format_date("transaction_dt").alias("transaction_dt"),
                        X.median_from_twice_cents("med2").alias("median"))
    raise ValueError(which)


def approx_group_median(feed: DataFrame) -> DataFrame:
    g = approx_group_stats(C.clean_for_date_report(feed), ["cmte_id", "transaction_dt"])
    return g.select("cmte_id", X.format_date("transaction_dt").alias("transaction_dt"), "approx_median",
                    F.col("n").alias("num_trans"), F.col("total").alias("total_amt"))


def sort_recipient_date(feed: DataFrame, folder: str) -> DataFrame:
    """Dense place of every date-report group, by recipient then date text. Writes the groups to `folder`."""
    clean = C.clean_for_date_report(feed)
    groups = clean.select("cmte_id", X.format_date("transaction_dt").alias("transaction_dt")).distinct()
    return ordered_positions(groups, ["cmte_id", "transaction_dt"], folder)


def date_report_text(report: DataFrame) -> DataFrame:
    """(cmte_id, transaction_dt, line): each date-report row as a pipe-delimited line."""
    return report.select(
        "cmte_id", "transaction_dt",
        X.delimited_line("cmte_id", "transaction_dt", "median", "num_trans",
                         X.plain_decimal_text("total_amt")).alias("line"),
    )


def format_dates(feed: DataFrame) -> DataFrame:
    """(seq, date_text) for every row with a valid date."""
    d = X.parse_date("transaction_dt")
    return feed.where(d.isNotNull()).select("seq", X.format_date(d).alias("date_text"))
