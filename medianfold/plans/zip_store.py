"""A stored ZIP report that takes in deliveries in any order.

A record that arrives late belongs in the middle of the report and changes the running figures of every later record of
its ZIP area. The store keeps rows by blocks of arrival order and, beside them, how often each amount occurs per ZIP and
block. A delivery is merged in by recomputing, for the ZIPs that it touches, only the blocks from its first record on; what
came before enters as counts of amounts. Rows of earlier blocks are not read.

Each load writes its rows to a folder of its own, with the first block that it replaces for each ZIP, and counts once it is
complete; nothing stored is written again. A load builds on lower load numbers alone, so a failed one can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medianfold.functions import exprs as X
from medianfold.operators import cleaning as C
from medianfold.operators.ordering import in_order, plan_ranges
from medianfold.operators.running import running_stats, value_histogram
from medianfold.sources.versions import publish, published

#: The first load divides its range of arrival positions into so many blocks; later loads keep their width.
BLOCKS = 64

TABLES = {
    "rows": "seq bigint, cmte_id string, zip_code string, amount decimal(38,2), added int, med2 decimal(38,0), n bigint, "
            "total decimal(38,2), block bigint",
    "amounts": "zip_code string, block bigint, value decimal(38,0), count bigint",
    "starts": "zip_code string, first_block bigint, first_seq bigint",
}


def _current(spark: SparkSession, loads: list[tuple[int, str]], table: str) -> DataFrame:
    """What the loads stored in `table`, without the blocks that a later load replaced."""
    def read(name: str) -> DataFrame:
        parts = [spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}").withColumn("load", F.lit(load)) for load, folder in loads]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    later = read("starts").select(F.col("zip_code").alias("_zip"), F.col("load").alias("_load"), "first_block")
    rows = read(table)
    return rows.join(later, (rows.zip_code == later["_zip"]) & (rows.load < later["_load"]) & (rows.block >= later.first_block),
                     "left_anti").drop("load")


def merge_into_zip_store(spark: SparkSession, feed: DataFrame, store: str, load_no: int, blocks: int = BLOCKS) -> None:
    """Merge a delivery, whose records may lie anywhere in arrival order, into the ZIP report under `store`; the first load
    starts it. Positions (`seq`) must differ from all stored ones."""
    clean = C.clean_for_zip_report(feed)
    loads = [(load, folder) for load, folder in published(spark, store) if load < load_no]
    if loads:
        width = spark.read.parquet(f"{loads[0][1]}/width").first()[0]
    else:
        low, high = clean.agg(F.min("seq"), F.max("seq")).first()
        width = 1 if low is None else (high - low) // blocks + 1
    block = F.floor(F.col("seq") / width)
    changed = clean.withColumn("block", block).withColumn("added", F.lit(load_no))
    starts = changed.groupBy("zip_code").agg(F.min("block").alias("first_block"), F.min("seq").alias("first_seq"))
    prior = None
    first = starts.agg(F.min("first_block")).first()[0]
    if loads and first is not None:
        from_first = starts.select("zip_code", "first_block")
        after = (_current(spark, loads, "rows").where(F.col("block") >= first).join(from_first, "zip_code")
                 .where(F.col("block") >= F.col("first_block")))
        changed = changed.unionByName(after.select(*changed.columns))
        before = _current(spark, loads, "amounts").join(from_first, "zip_code").where(F.col("block") < F.col("first_block"))
        prior = before.groupBy("zip_code", "value").agg(F.sum("count").alias("count"))

    def write(folder: str) -> None:
        stats = running_stats(changed.withColumn("paid", F.col("amount")), ["zip_code"], prior=prior)
        rows = stats.select("block", "seq", "cmte_id", "zip_code", F.col("paid").alias("amount"), "added",
                            F.col("med2").cast(X.CENTS_TYPE).alias("med2"), "n", "total")
        # A task holds a range of positions, so it writes to few blocks.
        in_order(rows, "seq", plan_ranges(changed, "seq")).write.partitionBy("block").parquet(f"{folder}/rows")
        value_histogram(changed, ["zip_code", "block"]).write.parquet(f"{folder}/amounts")
        starts.write.parquet(f"{folder}/starts")
        spark.range(1).select(F.lit(width).cast("bigint").alias("width")).write.parquet(f"{folder}/width")

    publish(spark, store, load_no, write)


def read_zip_store(spark: SparkSession, store: str, changes_of: int | None = None, rounding: str = "half_even") -> DataFrame:
    """The stored ZIP report in arrival order. With `changes_of`, the number of the last load, `change` tells whether that
    load 'inserted' a row, 'updated' it, as it follows an inserted one of its ZIP, or left it 'unchanged'."""
    loads = published(spark, store)
    rows = _current(spark, loads, "rows")
    cols = ["seq", "cmte_id", "zip_code", X.round_median(X.median_from_twice_cents("med2"), rounding).alias("run_med"),
            F.col("n").alias("num_zip_trans"), F.col("total").alias("total_zip_amt")]
    if changes_of is not None:
        starts = spark.read.parquet(f"{dict(loads)[changes_of]}/starts").select("zip_code", "first_seq")
        rows = rows.join(starts, "zip_code", "left")
        cols.append(F.when(F.col("added") == changes_of, "inserted").when(F.col("seq") > F.col("first_seq"), "updated")
                    .otherwise("unchanged").alias("change"))
    return rows.select(*cols).orderBy("seq")
