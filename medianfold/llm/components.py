"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medianfold.llm.text import materialised


def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of `links` (`a`, `b`): `id` and `component`, the smallest id it can reach.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours and itself. Each round writes its links to the shared folder. A
    node with very many neighbours is only ever reduced to its minimum and joined, so no task gathers
    them. The number of rounds grows with the logarithm of the number of nodes.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = materialised(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _print_of(links)) != before:
        before = now
        links = materialised(_tie(_tie(links, larger=True), larger=False))
    nodes = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Links as (larger, smaller) node. Tie each node's larger or smaller neighbours to its minimum."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        tied = links.join(least, F.col("b") == F.col("u")).select("a", F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        tied = links.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = tied.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return tied.where(F.col("a") != F.col("b")).distinct()


def _print_of(links: DataFrame) -> tuple:
    """A fingerprint of the whole set of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
