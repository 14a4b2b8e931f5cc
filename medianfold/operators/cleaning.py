"""Cleaning: which contribution records count, and why the others do not.

A record counts when it names a recipient, was made by an individual (no contributing committee)
and carries a well-formed amount. Text is compared exactly: nothing is trimmed and case is kept,
so a single space or 'NA' is a value. Invalid ZIP codes and dates do not remove a record here;
each report applies its own test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.functions import exprs as X

# The projection every cleaning step starts from: arrival order and the five used fields.
PROJECTED = ["seq", "cmte_id", "zip_code", "transaction_dt", "transaction_amt", "other_id"]


def has_recipient() -> Column:
    return ~X.is_empty("cmte_id")


def is_individual() -> Column:
    return X.is_empty("other_id")


def has_valid_amount() -> Column:
    return X.amount_is_valid("transaction_amt")


def is_clean() -> Column:
    return has_recipient() & is_individual() & has_valid_amount()


def project_input(df: DataFrame, order: str = "seq") -> DataFrame:
    """Arrival order plus the five used fields, as raw text."""
    return df.select(F.col(order).alias("seq"), *PROJECTED[1:])


def filter_individual(df: DataFrame) -> DataFrame:
    return project_input(df).where(is_individual())


def filter_recipient(df: DataFrame) -> DataFrame:
    return project_input(df).where(has_recipient())


def filter_amount(df: DataFrame) -> DataFrame:
    return project_input(df).where(has_valid_amount())


def filter_zip(df: DataFrame) -> DataFrame:
    return project_input(df).where(X.zip_is_valid("zip_code"))


def filter_date(df: DataFrame) -> DataFrame:
    return project_input(df).where(X.parse_date("transaction_dt").isNotNull())


def clean_contributions(df: DataFrame, order: str = "seq") -> DataFrame:
    """Clean rows as (seq, cmte_id, zip_code cut to five characters, transaction_dt as DATE or
    null, amount DECIMAL(38,2)). Filters reach the parquet scan; repeats are kept."""
    return df.where(is_clean()).select(
        F.col(order).alias("seq"),
        "cmte_id",
        X.zip_prefix("zip_code").alias("zip_code"),
        X.parse_date("transaction_dt").alias("transaction_dt"),
        X.parse_amount("transaction_amt").alias("amount"),
    )


def clean_for_zip_report(df: DataFrame, order: str = "seq") -> DataFrame:
    """Clean rows with a valid ZIP: (seq, cmte_id, zip_code as zip5, amount)."""
    return df.where(is_clean() & X.zip_is_valid("zip_code")).select(
        F.col(order).alias("seq"),
        "cmte_id",
        X.zip_prefix("zip_code").alias("zip_code"),
        X.parse_amount("transaction_amt").alias("amount"),
    )


def clean_for_date_report(df: DataFrame) -> DataFrame:
    """Clean rows with a valid date: (cmte_id, transaction_dt as DATE, amount)."""
    dt = X.parse_date("transaction_dt")
    return df.where(is_clean() & dt.isNotNull()).select(
        "cmte_id", dt.alias("transaction_dt"), X.parse_amount("transaction_amt").alias("amount")
    )


def rejection_reason() -> Column:
    """The first failing cleaning test, or null when the record is clean."""
    amt = F.col("transaction_amt")
    return (
        F.when(~has_recipient(), F.lit("no_recipient"))
        .when(~is_individual(), F.lit("not_individual"))
        .when(X.is_empty(amt), F.lit("no_amount"))
        .when(~has_valid_amount(), F.lit("bad_amount"))
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Quarantine: every record cleaning removes, with the reason it failed."""
    return (
        df.select("seq", "cmte_id", "other_id", "transaction_amt", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_outcome() -> Column:
    """Each record's outcome: its rejection reason, or which reports a clean record reaches."""
    zip_ok = X.zip_is_valid("zip_code")
    date_ok = X.parse_date("transaction_dt").isNotNull()
    reach = (
        F.when(zip_ok & date_ok, F.lit("both"))
        .when(zip_ok, F.lit("zip_only"))
        .when(date_ok, F.lit("date_only"))
        .otherwise(F.lit("neither"))
    )
    return F.coalesce(rejection_reason(), reach)


def cleaning_summary(df: DataFrame) -> DataFrame:
    """Rows per cleaning outcome; the counts add up to the input's row count."""
    return df.groupBy(cleaning_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
