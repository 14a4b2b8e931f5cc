"""Near-duplicate embeddings by PCA-ordered tiles.

Vectors are scaled to unit length; equal ones form a class and are compared once. The classes are sorted
along the first principal component and cut into tiles. Two tiles are compared only if their ranges
on that component come close enough: vectors with cosine c are sqrt(2 - 2c) apart, in every direction.
Inside a pair of tiles the products of the leading components are summed first. The rest of a cosine is
at most the product of both suffix norms; pairs that can't reach the threshold with it stop there, and
only the others get their whole product, in double precision.

A pair of blocks of tiles yields how many links each vector has and a spanning forest of them, never the
links themselves, so a group of near copies costs rows in proportion to its size. The tiles are stored once
and read wherever they are compared: the work grows with the number of pairs, the disk with the vectors.

Vectors of different dimensions have no cosine: each dimension that several vectors share is compared on
its own. Vectors that are null, zero or hold null or non-finite components are linked with nothing. Ids must
be unique. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medianfold.llm.components import connected_components
from medianfold.llm.text import arrow_batches, materialised

TILE = 2048
#: Tiles of one block. A task compares two blocks.
BLOCK = 32
#: Leading components compared first.
LEADING = 16
#: More than the rounding of a sum of double products, so that no bound rejects a pair at the limit.
SLACK = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of unit length. Scaled by their largest component first, so that squares of very large or
    small components stay finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The axes as columns, strongest first, from the sum of outer products, a matrix of size**2."""
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _unit(_matrix(batch.column("vector"), size))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"row": np.arange(size), "sums": list(total)})

    parts = vectors.select("vector").mapInArrow(outer, "row bigint, sums array<double>")
    summed = parts.select("row", F.posexplode("sums").alias("column", "x")).groupBy("row", "column").agg(F.sum("x"))
    scatter = np.zeros((size, size))
    for row, column, x in summed.collect():
        scatter[row, column] = x
    return np.linalg.eigh((scatter + scatter.T) / 2)[1][:, ::-1]


def _matrix(column, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `a` and `b` (unit vectors) with a cosine of `least` or more; each pair once if `same`."""
    pa_, pb = a @ axes, b @ axes
    rest = [np.sqrt(np.maximum((p[:, LEADING:] ** 2).sum(axis=1), 0)) for p in (pa_, pb)]
    found = []
    for at in range(0, len(a), 512):
        lead = pa_[at:at + 512, :LEADING] @ pb[:, :LEADING].T
        i, j = np.nonzero(lead + np.outer(rest[0][at:at + 512], rest[1]) >= least - SLACK)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for cut in range(0, len(i), 1 << 17):
            x, y = i[cut:cut + (1 << 17)], j[cut:cut + (1 << 17)]
            close = np.einsum("ij,ij->i", a[x], b[y]) >= least
            found.append((x[close], y[close]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links i-j let it reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = 0.9) -> DataFrame:
    """One row per vector: the id, `n_links`, `component_id` and `kept`, true for the vector that gives
    its component the id."""
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    linked = rows.sparkSession.createDataFrame([], f"id {kind}, n_links bigint, component {kind}")
    for size, _ in sizes:
        linked = linked.unionByName(_linked(usable.where(F.size("vector") == size), kind, size, similarity))
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _linked(usable: DataFrame, kind: str, size: int, similarity: float) -> DataFrame:
    """`id`, `n_links` and `component` of vectors that all have `size` components."""
    # -0.0 equals 0.0; adding zero makes their bits equal too.
    same = F.transform("vector", lambda x: x + F.lit(0.0))
    keyed = materialised(usable.select("id", same.alias("vector")).select(
        "id", "vector", F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(7), "vector").alias("key2")))
    classes = keyed.groupBy("key1", "key2").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"))
    axes = _principal_axes(keyed, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _unit(_matrix(batch.column("vector"), size)) @ axes[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), batch.column("copies"),
                                              pa.array(along)], ["id", "vector", "copies", "along"])

    firsts = keyed.join(classes.select(F.col("class").alias("id"), "copies"), "id").select("id", "vector", "copies")
    placed = materialised(firsts.mapInArrow(place, f"id {kind}, vector array<double>, copies bigint, along double"))
    tiles = materialised(_tiles(placed))
    found = _compared(tiles, kind, size, axes, similarity)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where(F.col("id") != F.col("root")).select(F.col("id").alias("a"),
                                                                                 F.col("root").alias("b")))
    known = (classes.join(links.withColumnRenamed("id", "class"), "class", "left")
             .join(groups.withColumnRenamed("id", "class"), "class", "left")
             .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class").alias("component")))
    return keyed.select("id", "key1", "key2").join(known, ["key1", "key2"]).select("id", "n_links", "component")


def _tiles(placed: DataFrame) -> DataFrame:
    """Rows `tile`, `low`, `high` and the tile's members as one array each, in order of `along`."""
    total = placed.count()
    n = max(-(-total // TILE), 1)
    cuts = placed.select(F.percentile_approx("along", [k / n for k in range(1, n)] or [0.5],
                                             max(10_000, 20 * n))).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if n > 1 else F.array().cast("array<double>")
    # Many vectors at one place would share a tile; a hash splits what a range can't.
    ranged = placed.withColumn("range", F.size(F.filter(bounds, lambda x: x < F.col("along"))))
    counts = ranged.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE)).alias("parts"))
    split = ranged.join(counts, "range").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    return split.groupBy(F.struct("range", "part").alias("tile")).agg(
        F.min("along").alias("low"), F.max("along").alias("high"),
        F.collect_list(F.struct("id", "copies", "vector")).alias("members"))


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, links and roots of several comparisons as one: each vector once, with all its links."""
    ids, links, roots = map(np.concatenate, zip(*parts))
    names, at = np.unique(np.concatenate([ids, roots]), return_inverse=True)
    i, j = at[:len(ids)], at[len(ids):]
    return names, np.bincount(i, links, len(names)).astype(np.int64), names[_roots(len(names), i, j)]


def _compared(tiles: DataFrame, kind: str, size: int, axes: np.ndarray, similarity: float) -> DataFrame:
    """Linked vectors with their number of links and the smallest vector that they reach, once for each
    two blocks of tiles that hold some."""
    reach = float(np.sqrt(max(2 - 2 * similarity, 0))) + SLACK
    blocks = tiles.coalesce(max(-(-tiles.count() // BLOCK), 8))
    left, right = blocks.toDF("t", "low", "high", "left"), blocks.toDF("u", "from", "to", "right")
    # Every two blocks meet by reading both where they are stored; shuffled tiles would be copied for each pair.
    near = (F.col("t") <= F.col("u")) & (F.col("low") - reach <= F.col("to")) & (F.col("from") - reach <= F.col("high"))
    pairs = left.join(right.hint("shuffle_replicate_nl"), near).select((F.col("t") == F.col("u")).alias("same"), "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for whole in batches:
            for k in range(whole.num_rows):
                same, *sides = (whole.column(c)[k] for c in ("same", "left", "right"))
                sides = [s.values for s in sides]
                a, b = (_unit(_matrix(s.field("vector"), size)) for s in sides)
                i, j = _links(a, b, axes, similarity, same.as_py())
                ids = [s.field("id").to_numpy(zero_copy_only=False) for s in sides]
                copies = [s.field("copies").to_numpy() for s in sides]
                if same.as_py():
                    counts = np.bincount(i, copies[0][j], len(a)) + np.bincount(j, copies[0][i], len(a))
                    names, nodes = ids[0], (i, j)
                else:
                    counts = np.concatenate([np.bincount(i, copies[1][j], len(a)), np.bincount(j, copies[0][i], len(b))])
                    names, nodes = np.concatenate(ids), (i, j + len(a))
                linked = counts > 0
                if linked.any():
                    found.append((names[linked], counts[linked], names[_roots(len(names), *nodes)[linked]]))
                if len(found) == BLOCK:
                    found = [_merged(found)]
        if found:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(dict(zip(("id", "links", "root"), _merged(found)))),
                                             preserve_index=False)

    with arrow_batches(tiles.sparkSession, 4):
        return materialised(pairs.mapInArrow(compare, f"id {kind}, links bigint, root {kind}"))
