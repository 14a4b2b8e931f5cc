"""Near-duplicate documents by MinHash over word shingles.

1. A document's set of shingles is hashed once. One permutation gives all of its signature: the hash
   range is cut into bins and each bin keeps its smallest value. An empty bin borrows from a bin that a
   fixed random order picks for it, so equal sets stay equal and small sets behave like large ones.
2. Documents with equal sets form a class; from here on a class is one row, so a document copied a
   million times costs no more than one.
3. The signature is cut into bands. Classes that agree in a band share a bucket, and every member of a
   bucket is compared with two hubs of it, never with all others: candidates grow with the members.
   One hub is the member most like those it was compared with so far, as the original of many altered
   copies is; the other is drawn for each round from an order of all members that the buckets share, so
   that a group which fills many buckets has few hubs.
4. Candidates are confirmed on their full sets. Linked documents form components. Buckets that still
   join different components get another round. Two rounds tie large groups together.
5. What is left is found exactly: members of buckets that still hold several components are joined on
   their rarest shingles. Two sets as similar as asked must share one of them, so neither the number of
   rounds nor a template that many documents have in common hides a pair. These pairs are confirmed
   like the others.

A document with fewer words than a shingle is one shingle, the whole sequence; one without words has
none and is linked with nothing. Only A-Z are lower-cased. Shingles are compared by 64-bit hashes. Ids
must be unique; a row with a null id is linked with nothing. A component's id is its smallest document
id. At similarity 0.8 two documents share a bucket with probability 0.99998.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.llm.components import connected_components
from medianfold.llm.text import arrow_batches, bind, materialised, text_of, windows_of, words_of

BANDS = 36
ROWS = 6
BINS = BANDS * ROWS
HUB_ROUNDS = 2
#: Documents whose shingles are sent to Python at a time.
BATCH_DOCS = 1000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shingles_of(text: Column, words: int) -> Column:
    """The distinct hashed shingles of a text, sorted."""
    def hashed(w: Column) -> Column:
        return F.when(F.size(w) >= words, windows_of(w, words)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(
            F.array().cast("array<bigint>"))

    return F.sort_array(F.array_distinct(bind(words_of(F.translate(text, UPPER, UPPER.lower())), hashed)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: Row j: the order in which an empty bin j looks for a bin to borrow from.
DONORS = np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band keys of the sets values[starts[i]:starts[i + 1]], none of them empty."""
    sizes = np.diff(starts)
    n = len(sizes)
    row = np.repeat(np.arange(n), sizes)
    hashes = _mixed(values.view(np.uint64))
    bins = (hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    place = row * BINS + bins.astype(np.int64)
    order = np.lexsort((hashes, place))
    first = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
    signature = np.zeros(n * BINS, np.uint64)
    filled = np.zeros(n * BINS, bool)
    signature[place[first]], filled[place[first]] = hashes[first], True
    signature, filled = signature.reshape(n, BINS), filled.reshape(n, BINS)
    doc, empty = np.nonzero(~filled)
    borrowed = signature.copy()
    for step in range(BINS):
        if not len(doc):
            break
        donor = DONORS[empty, step]
        found = filled[doc, donor]
        borrowed[doc[found], empty[found]] = signature[doc[found], donor[found]]
        doc, empty = doc[~found], empty[~found]
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
    for part in range(ROWS):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + borrowed[:, part::ROWS])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the shingles by the band keys, a few hundred documents at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            sets = batch.column("shingles")
            starts = sets.offsets.to_numpy()
            values = sets.values.to_numpy(zero_copy_only=False)[starts[0]:starts[-1]]
            keys = band_keys(values, starts - starts[0])
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "n", "key1", "key2")] + [bands],
                                             ["id", "n", "key1", "key2", "bands"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document: the id, `n_shingles`, `component_id` and `kept`, true for the document
    that gives its component the id."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def sets(some: DataFrame) -> DataFrame:
        return some.select("id", shingles_of(F.col("text"), shingle_words).alias("shingles"))

    keyed = sets(texts).withColumn("n", F.size("shingles").cast("bigint")).withColumn(
        "key1", F.xxhash64("shingles")).withColumn("key2", F.xxhash64(F.lit(7), "shingles"))
    with arrow_batches(docs.sparkSession, BATCH_DOCS):
        signed = materialised(keyed.where((F.col("n") > 0) & F.col("id").isNotNull()).mapInArrow(
            _signatures, f"id {kind}, n bigint, key1 bigint, key2 bigint, bands array<bigint>"))
    classes = materialised(signed.groupBy("key1", "key2").agg(F.min("id").alias("class")))
    firsts = signed.join(classes, F.col("id") == F.col("class"), "left_semi")
    joined = _join_classes(firsts, texts, sets, similarity)
    known = materialised(classes.join(joined.withColumnRenamed("id", "class"), "class", "left")
                         .select("key1", "key2", F.coalesce("component", "class").alias("component")))
    found = signed.select("id", "key1", "key2").join(known, ["key1", "key2"]).select("id", "component")
    return _with_all(texts, signed, found, id_col)


def _with_all(docs: DataFrame, signed: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    """Add the documents without words, which have no signature."""
    sizes = signed.select("id", "n").join(found, "id")
    return (docs.select("id").join(sizes, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _join_classes(firsts: DataFrame, texts: DataFrame, sets, similarity: float) -> DataFrame:
    """Components of the classes' first documents: `id` and `component`, for linked ones only."""
    spread = firsts.select("id", "n", F.explode("bands").alias("bucket"))
    # Tables of keys are written before they are joined: a join of two plain tables can split a key that
    # holds very many rows.
    shared = materialised(spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1))
    members = materialised(spread.join(shared, "bucket", "left_semi"))
    involved = members.select("id").distinct()
    full = materialised(sets(texts.join(involved, "id", "left_semi")))
    labels = materialised(involved.select("id", F.col("id").alias("component"), F.lit(0.0).alias("likeness"),
                                          F.lit(0).cast("bigint").alias("tests")))
    tested = None
    for turn in range(HUB_ROUNDS):
        pairs = _candidates(members, labels, tested, similarity, turn)
        compared = materialised(_compared(materialised(pairs), full, similarity))
        if compared.where("linked").isEmpty():
            break
        tested = compared.select("a", "b") if tested is None else tested.unionByName(compared.select("a", "b"))
        labels = materialised(_relabelled(labels, compared))
    compared = materialised(_compared(materialised(_sharing_rare(members, labels, full, similarity)), full, similarity))
    return _relabelled(labels, compared).select("id", "component")


def _sharing_rare(members: DataFrame, labels: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different components that can be similar enough, among the members of buckets that
    hold several components.

    Each set is put in order, shingles that few sets have first. Sets that share `least` shingles share
    one before the last `least - 1` of either, and the first one they share tells how many more can
    follow. The smaller set of a pair needs fewer of its shingles looked at than the larger one."""
    percent = round(100 * similarity)
    known = members.join(labels.select("id", "component"), "id")
    mixed = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        F.col("low") != F.col("high"))
    left = materialised(known.join(mixed, "bucket", "left_semi").select("id", "n", "component").distinct())
    spread = full.join(left, "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    # A shingle that only one set has takes its place in the order, but joins nothing.
    held = materialised(spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")))
    ordered = spread.join(held, "shingle").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("ordered"))

    def least(share: float, of: int) -> Column:
        return F.ceil(share * F.col("n") / of)

    places = materialised(
        left.join(ordered, "id")
        .select("id", "n", "component", (F.col("n") - least(2 * percent, 100 + percent) + 1).alias("short"),
                F.posexplode(F.slice("ordered", F.lit(1), (F.col("n") - least(percent, 100) + 1).cast("int"))).alias("at", "one"))
        .where(F.col("one.held") > 1)
        .select(F.col("one.shingle").alias("shingle"), "id", "n", "component", "at", (F.col("at") < F.col("short")).alias("early")))
    small = places.where("early").select("shingle", *(F.col(c).alias(f"small_{c}") for c in ("id", "n", "component", "at")))
    both = F.least(F.col("n") - F.col("at"), F.col("small_n") - F.col("small_at"))
    # The first shingle that a pair shares leaves room for enough others, so each similar pair passes there.
    return (places.join(small, "shingle")
            .where((F.col("component") != F.col("small_component")) & (100 * F.col("small_n") >= percent * F.col("n"))
                   & (F.struct("small_n", "small_id") < F.struct("n", "id"))
                   & ((100 + percent) * both >= percent * (F.col("n") + F.col("small_n"))))
            .select("id", "small_id").distinct()
            .select(F.greatest("id", "small_id").alias("a"), F.least("id", "small_id").alias("b")))


def _candidates(members: DataFrame, labels: DataFrame, tested: DataFrame | None, similarity: float,
                turn: int) -> DataFrame:
    """Each bucket's members beside its hubs, where they are in different components, their sizes
    allow a link and the pair is new."""
    known = members.join(labels, "id")
    drawn = F.xxhash64(F.lit(turn), "id").alias("drawn")
    # Two more tests than there were, so that a member with few of them doesn't pass for the most alike.
    central = (F.col("likeness") / (F.col("tests") + 2)).alias("central")
    hubs = (known.groupBy("bucket").agg(
        F.array(*(F.max(F.struct(first, drawn, "id", "n", "component")) for first in (central, F.lit(0.0).alias("central"))))
        .alias("hubs"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where(F.col("low") != F.col("high")).select("bucket", F.explode(F.array_distinct("hubs")).alias("hub")))
    small, large = F.least("n", "hub.n"), F.greatest("n", "hub.n")
    pairs = (known.join(hubs, "bucket").where((F.col("component") != F.col("hub.component")) & (small >= similarity * large))
             .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct())
    return pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")


def _compared(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """The pairs with the `likeness` of their full sets and whether they are `linked`. Compared in whole
    percent, so that a pair right at the limit counts."""
    left = full.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = full.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    either = F.size("sa") + F.size("sb") - F.col("both")
    return (pairs.join(left, "a").join(right, "b").withColumn("both", both)
            .select("a", "b", (F.col("both") / either).alias("likeness"),
                    (100 * F.col("both") >= round(100 * similarity) * either).alias("linked")))


def _relabelled(labels: DataFrame, compared: DataFrame) -> DataFrame:
    """Join the components that the new links connect and add each document's new comparisons."""
    of = labels.select("id", "component")
    crossing = (compared.where("linked").join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b")
                .select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    merged = connected_components(crossing).toDF("component", "into")
    ends = compared.select(F.explode(F.array("a", "b")).alias("id"), F.col("likeness").alias("new")).groupBy("id").agg(
        F.sum("new").alias("new"), F.count(F.lit(1)).alias("more"))
    return (labels.join(merged, "component", "left").join(ends, "id", "left")
            .select("id", F.coalesce("into", "component").alias("component"),
                    (F.col("likeness") + F.coalesce("new", F.lit(0.0))).alias("likeness"),
                    (F.col("tests") + F.coalesce("more", F.lit(0))).alias("tests")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """The documents with their columns, one of each component."""
    gone = near_duplicates(docs, id_col, text_col, shingle_words, similarity).where(~F.col("kept"))
    return docs.join(gone.select(id_col), id_col, "left_anti").select(*docs.columns)
