"""Exact grouped statistics: median, count and total of an amount per key.

The median is computed on whole cents with Spark's `percentile` aggregate. Its buffer is a map
from distinct value to count, merged map-side before the shuffle (partial aggregation), so a hot
group costs memory in proportion to its distinct amounts, never its rows. The two middle values of an even group
are averaged in double precision, which is exact for whole cents below 2^52; larger amounts are added
separately. The median is carried as twice its value in cents: a whole number, exact, and ready for
either rounding rule.

Groups that may hold a good part of all rows, such as a ZIP area, go through `large_group_stats`, which
never brings a group's distinct amounts together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medianfold.functions import exprs as X


#: Amounts beyond this many cents are averaged apart: `percentile` computes in double precision.
LARGE = 2**50


def group_stats(df: DataFrame, keys: Sequence[str], amount: str = "amount") -> DataFrame:
    """Per key: med2 (twice the exact median, in cents), n (row count), total (exact sum).

    Amounts beyond `LARGE` take part in the percentile as `LARGE`, which keeps their order, and are listed. Where a
    middle rank falls on one of them, the difference is added back."""
    c = X.cents(amount)
    groups = df.groupBy(*keys).agg(
        (F.percentile(F.greatest(F.least(c, F.lit(LARGE)), F.lit(-LARGE)).cast("bigint"), F.lit(0.5)) * F.lit(2))
        .cast(X.CENTS_TYPE).alias("_mid"),
        F.sort_array(F.collect_list(F.when(F.abs(c) > LARGE, c))).alias("_large"),
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).cast(X.AMOUNT_TYPE).alias("total"),
    )
    n, size, negative = F.col("n"), F.size("_large"), F.size(F.filter("_large", lambda x: x < 0))

    def more(rank: Column) -> Column:
        return (F.when(rank <= negative, F.get("_large", (rank - 1).cast("int")) + LARGE)
                .when(rank > n - size + negative, F.get("_large", (size - n + rank - 1).cast("int")) - LARGE).otherwise(0))

    added = F.when(size > 0, more(F.floor((n + 1) / 2)) + more(F.floor(n / 2) + 1)).otherwise(0)
    return groups.select(*keys, (F.col("_mid") + added).cast(X.CENTS_TYPE).alias("med2"), "n", "total")


def approx_group_stats(df: DataFrame, keys: Sequence[str], amount: str = "amount",
                       accuracy: int = 10000) -> DataFrame:
    """Per key: approx_median, one of the group's own amounts whose rank is within n/accuracy of
    the middle (a mergeable sketch, constant memory per group), exact n and total."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(amount, F.lit(0.5), F.lit(accuracy)).cast(X.AMOUNT_TYPE).alias("approx_median"),
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).cast(X.AMOUNT_TYPE).alias("total"),
    )


def large_group_stats(df: DataFrame, keys: Sequence[str], amount: str = "amount", width: int = 10_000) -> DataFrame:
    """The same figures as `group_stats` without gathering a group. Equal amounts are counted first, then
    ranges of `width` cents; only the ranges that hold a middle rank are looked into."""
    counts = df.groupBy(*keys, X.cents(amount).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(amount).alias("_s")).withColumn("_range", F.floor(F.col("_v") / F.lit(width)))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n")
    low, high = F.floor((n + 1) / 2), F.floor(n / 2) + 1  # ranks of the two middle values
    ranked = ranges.select(*keys, "_range", (F.sum("_c").over(upto) - F.col("_c")).alias("_before"),
                           F.sum("_c").over(upto).alias("_upto"), F.sum("_c").over(group).alias("n"),
                           F.sum("_s").over(group).cast(X.AMOUNT_TYPE).alias("total"))
    middle = ranked.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto")
    inside = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = counts.select(*keys, "_range", "_v", "_c").join(middle, [*keys, "_range"]).withColumn(
        "_upto", F.col("_before") + F.sum("_c").over(inside))

    def at(rank):
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank), F.col("_v")))

    return values.groupBy(*keys, "n", "total").agg((at(low) + at(high)).alias("med2")).select(*keys, "med2", "n", "total")


def twice_median(amounts: str, n: str) -> Column:
    """Twice the exact median, in cents, of `n` amounts given as a sorted array of (value, count)."""
    low, high = F.floor((F.col(n) + 1) / 2), F.floor(F.col(n) / 2) + 1

    def step(seen: Column, one: Column) -> Column:
        upto = seen["upto"] + one["count"]

        def times(rank: Column) -> Column:
            return F.when((seen["upto"] < rank) & (upto >= rank), 1).otherwise(0)

        return F.struct(upto.alias("upto"), (seen["sum"] + one["value"] * (times(low) + times(high))).cast(X.CENTS_TYPE).alias("sum"))

    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast(X.CENTS_TYPE).alias("sum"))
    return F.aggregate(amounts, start, step)["sum"]
