"""Mixing sources to target weights.

Sources share the corpus's words by weight. No source may be used more than `max_epochs` times, so
what exceeds that goes to the others by weight, until none is above.

Documents fall into `BLOCKS` hashed blocks per source. A source gives all its blocks as often as its
target covers the whole source, and for the rest a permuted choice of blocks that comes closest to
the target. The block copies are then dealt to output shards by a splitting tree: each node sends a
random half of its copies to either side, so what a side gets of each source follows the multivariate
hypergeometric distribution and all quotas stay exact. Inside its shard a document's place is a hash.

Only the table of blocks, bounded by the number of sources, is ever ordered as a whole. Every choice
hashes ids with `seed`, so reruns agree. Texts are taken whole. Null and empty texts have size 0 and
are taken like any document of their block. A null source is a source of its own, the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medianfold.llm.text import count_words, materialised, text_of

BLOCKS = 256
#: Passes that fill the gap left by the pass before with smaller blocks.
FILLS = 4


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Add `target` to a table with one row per source (`source`, `source_size`). Weights repeat
    over the sources in order of their names."""
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weighted = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
                .withColumn("most", F.col("source_size") * max_epochs)
                .withColumn("full_at", F.col("most") / F.col("weight")))
    # A common level of words per unit of weight fills sources up; those full below it keep their
    # most. In order of filling, the level is right at the first source that is not yet full.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, on = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(on))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())
    return (levels.withColumn("level", level["level"])
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .drop("most", "full_at", "level", "weight"))


def _choose_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: how often the mix takes each block."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    out = (blocks.withColumn("whole", whole.cast("int"))
           .withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size"))
           .withColumn("extra", F.lit(0)).withColumn("order", F.xxhash64(F.lit(seed), "source", "block")))
    source = Window.partitionBy("source")
    for last in [False] * FILLS + [True]:
        fits = (F.col("extra") == 0) & (F.col("block_size") > 0)
        if not last:
            fits &= F.col("block_size") <= F.col("gap")
        size = F.when(fits, F.col("block_size")).otherwise(0)
        upto = F.sum(size).over(source.orderBy("order", "block").rowsBetween(Window.unboundedPreceding, 0))
        if last:  # one more block, the smallest, where that comes closer than stopping short
            smallest = F.min(F.when(fits, F.struct("block_size", "order", "block"))).over(source)
            take = fits & (F.col("block") == smallest["block"]) & (F.col("block_size") < 2 * F.col("gap"))
        else:
            take = fits & (upto <= F.col("gap"))
        out = out.withColumn("take", take.cast("int"))
        out = (out.withColumn("gap", F.col("gap") - F.sum(F.col("take") * F.col("block_size")).over(source))
               .withColumn("extra", F.col("extra") + F.col("take")))
    return out.withColumn("copies", F.col("whole") + F.col("extra"))


def _deal_to_shards(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add `shards`: for each copy of a block, the output shard, one of 2 ** levels."""
    copies = blocks.where(F.col("copies") > 0).select(
        "source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = node.orderBy(F.xxhash64(F.lit(seed + level + 1), "source", "block", "copy"), "source", "block", "copy")
        right = F.row_number().over(drawn) * 2 > F.count(F.lit(1)).over(node)
        copies = copies.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    dealt = copies.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    dealt = dealt.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "shards")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return blocks.join(dealt, same, "left").select(
        "source", "block", "source_size", "target", "copies",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, shard_levels: int = 4,
             seed: int = 17) -> DataFrame:
    """One row per document: the id, its `size` in words, its source's `source_size` and `target`,
    the words `taken` from it with repeats, and the output shard of each copy in `shards`."""
    mixed = _mix(docs, id_col, text_col, source_col, weights, max_epochs, shard_levels, seed)
    return mixed.select(F.col(id_col), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"),
                        F.col("_shards").alias("shards"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, shard_levels: int = 4,
        seed: int = 17) -> DataFrame:
    """The mixed documents with their columns: a row for each copy, together by output shard and
    shuffled inside it."""
    mixed = _mix(docs, id_col, text_col, source_col, weights, max_epochs, shard_levels, seed)
    copies = mixed.select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col("_copy"))
    return (copies.withColumn("_place", place).repartitionByRange(F.col("_shard"), F.col("_place"))
            .sortWithinPartitions("_shard", "_place").select(*docs.columns))


def _mix(docs, id_col, text_col, source_col, weights, max_epochs, shard_levels, seed) -> DataFrame:
    sized = (docs.withColumn("_size", count_words(text_of(text_col)))
             .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int")))
    blocks = materialised(sized.groupBy(F.col(source_col).alias("source"), F.col("_block").alias("block"))
                          .agg(F.sum("_size").alias("block_size")))
    sources = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, max_epochs)
    sources = sources.withColumnRenamed("source", "_source")
    known = blocks.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = materialised(_deal_to_shards(_choose_blocks(known, seed), shard_levels, seed)).select(
        F.col("source").alias("_from"), F.col("block").alias("_of"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("copies").alias("_copies"), F.col("shards").alias("_shards"))
    return sized.join(plan, F.col(source_col).eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_of")))
