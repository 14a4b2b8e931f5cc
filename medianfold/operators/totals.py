"""Running count and total per key with built-in windows only.

Order values are cut into blocks of `width`. They are unique within a key, so a block holds at most
`width` rows however large the key is. A window numbers and sums the rows of a block, and the totals of
the key's earlier blocks, a small table, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WIDTH = 1_000_000


def running_totals(df: DataFrame, keys: Sequence[str], order: str = "seq", amount: str | None = None,
                   width: int = BLOCK_WIDTH) -> DataFrame:
    """Add `n`, the number of the key's rows so far, and with `amount` also `total`, their exact sum.
    Keys must not be null."""
    cols = [*keys, "_block"]
    value = F.lit(0) if amount is None else F.col(amount)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(width)))
    sums = blocked.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*cols, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                          F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_t0"))
    upto = Window.partitionBy(*cols).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = blocked.withColumn("_n", F.count(F.lit(1)).over(upto)).withColumn("_t", F.sum(value).over(upto))
    out = out.join(offsets, cols).withColumn("n", F.col("_n0") + F.col("_n"))
    if amount is not None:
        out = out.withColumn("total", (F.col("_t0") + F.col("_t")).cast("decimal(38,2)"))
    return out.drop("_block", "_n", "_t", "_n0", "_t0")
