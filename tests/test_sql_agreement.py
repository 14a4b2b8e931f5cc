"""Every job that has a DuckDB statement returns the same rows as it, over the stored tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from medianfold.plans import catalog, duckdb_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(duckdb_sql) if n.endswith("_SQL"))
ORDERED = {"running_stats_by_zip", "running_stats_by_zip_half_up", "running_stats_by_recipient_zip",
           "running_stats_by_recipient", "running_stats_all_deliveries", "resume_running_stats_late",
           "stats_by_recipient_date", "stats_by_recipient_date_half_up",
           "stats_by_recipient_date_chronological", "union_batches", "backfill_zip_report"}
TABLES = ["contributions", "late_contributions", "contribution_lines"]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() + 0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = [tuple(_norm(v) for v in r) for r in getattr(catalog, name)(spark, folder).collect()]
    want = duck_rows(folder, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert len(got) == len(want)
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
