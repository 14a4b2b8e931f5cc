"""Builders for small feeds written in a compact form, cmte_id|zip_code|transaction_dt|
transaction_amt|other_id, with the other record fields left empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from medianfold.sources.records import FEED_SCHEMA, RECORD_FIELDS

COMPACT = ["cmte_id", "zip_code", "transaction_dt", "transaction_amt", "other_id"]


def compact_rows(text: str) -> list[list[str | None]]:
    rows = []
    for line in text.strip("\n").split("\n"):
        parts = line.split("|")
        rows.append([p if p != "" else None for p in parts])
    return rows


def feed(spark: SparkSession, text: str, batch_of=lambda i: 0) -> DataFrame:
    """A feed whose seq is the 1-based line number."""
    out = []
    for i, parts in enumerate(compact_rows(text), start=1):
        rec = dict.fromkeys(RECORD_FIELDS)
        rec.update(zip(COMPACT, parts))
        out.append([i] + [rec[f] for f in RECORD_FIELDS] + ["file.txt", batch_of(i), dt.datetime(2017, 1, 1)])
    return spark.createDataFrame(out, FEED_SCHEMA)


def pipe_rows(df: DataFrame) -> list[str]:
    """Rows as '|'-joined text, decimals printed without trailing zeros."""
    def text(v):
        if v is None:
            return ""
        if hasattr(v, "normalize"):
            s = format(v.normalize(), "f")
            return s
        return str(v)
    return ["|".join(text(v) for v in r) for r in df.collect()]
