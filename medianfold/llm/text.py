"""Column expressions shared by the text operators, and how they keep intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medianfold.session import run_folder, shared_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"


def text_of(text_col: str) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(text_col), F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def windows_of(words: Column, n: int) -> Column:
    """The 64-bit hash of every run of `n` words, in order; none if there are fewer words."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, n))))


def bind(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def materialised(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder, so that neither a lost executor nor a
    second use computes it again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Like `materialised`, as Parquet: smaller, and each later use reads only its columns."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send at most `rows` rows to Python at a time: for rows that are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
