"""Running medians within one percent of the middle rank, with built-in functions only.

A median moves slowly: while a key's rows grow by one percent, its rank among them moves by half a percent at most. So a
key's rows are cut into steps that each end where their number has grown by one percent, a quantile sketch is built per
step, and the sketches of all steps before give one median that holds for the whole step. A key of a billion rows has
about two thousand steps. Sketches are merged before the shuffle, so no task receives a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medianfold.functions import exprs as X
from medianfold.operators.totals import running_totals

GROWTH = 1.01
#: Size of a sketch: ranks are within 0.1% of the exact ones, and exact below so many rows.
SKETCH = 4000


def approx_running_median(df: DataFrame, keys: Sequence[str], order: str = "seq", amount: str = "amount") -> DataFrame:
    """Add `n` and `total`, the exact running count and sum, and `approx_med`, one of the key's amounts so far whose rank k
    among them satisfies |k - (n + 1) / 2| <= 0.01 n + 1. Amounts must fit 64 bits in cents; keys must not be null."""
    rows = running_totals(df, keys, order, amount).withColumn("_cents", X.cents(amount).cast("bigint")).withColumn(
        "_step", F.floor(F.log(GROWTH, F.col("n"))))
    steps = rows.groupBy(*keys, "_step").agg(F.kll_sketch_agg_bigint("_cents", F.lit(SKETCH)).alias("_sketch"),
                                             F.min_by("_cents", "n").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.withColumn("_before", F.kll_merge_agg_bigint("_sketch", F.lit(SKETCH)).over(earlier))
    # Nothing comes before a key's first row, whose median is its own amount.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("_step")) == 1
    medians = before.select(*keys, "_step", F.when(first, F.col("_first")).otherwise(
        F.kll_sketch_get_quantile_bigint("_before", F.lit(0.5))).alias("_median"))
    return rows.join(medians, [*keys, "_step"]).withColumn("approx_med", X.cents_to_amount("_median")).drop(
        "_step", "_cents", "_median")
