"""How much the sources of a language differ in the words they use, and which words set a source apart.

A term is a run of ASCII letters and characters beyond ASCII; A-Z are lower-cased. A language keeps the terms that
at least `MIN_DOCS` of its documents hold. Every source gives each kept term a smoothed probability, a whole number of
billionths: p = 1 + floor(10^9 (count + 1) / (all counts + number of kept terms)), and so does the language as a whole.
Two probabilities differ by floor((p - q)^2 / q). All arithmetic is in whole numbers, so results never depend on how
Spark deals the rows.

Words are long and repeat in every document, so they are kept out of the shuffles:

1. One pass over the texts counts terms within each batch of documents and stores the counts with the term and its
   64-bit digest.
2. Counts are added up by digest; these passes read and shuffle numbers only.
3. The least and the greatest term of a digest tell whether two terms share it. Terms that do are counted under
   their text from then on.
4. The text is joined back for the terms that the result names.

The sum over all kept terms for two sources is taken apart, so that only terms which both sources use are ever paired:
what a term adds beyond one that neither uses is known from either count alone, but for a correction where both
count. A hot source or a frequent word costs one row per batch before it is shuffled.

Null texts, languages and sources count as empty; an empty text adds its source to the result and no terms. Repeated
rows count as documents of their own. An empty table gives an empty result. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medianfold.llm.text import stored, text_of

MIN_DOCS = 3
TOP_TERMS = 200
GROUP, TERM = ["lang", "source"], ["lang", "digest", "split"]

#: Every byte in lower case; 0 where it is no part of a term.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the number of each term's text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    chars = LETTERS[held]
    inside = chars > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    starts[firsts] = inside[firsts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | starts[1:]
    at = np.flatnonzero(starts)
    offsets = np.zeros(len(at) + 1, np.int32)
    np.cumsum(np.flatnonzero(stops) - at + 1, out=offsets[1:])
    terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(chars[inside]))
    return terms, np.searchsorted(bounds, at, side="right") - 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's terms per language and source, with their occurrences and documents."""
    for batch in batches:
        terms, doc = terms_of(batch.column("text"))
        if not len(terms):
            continue
        coded = terms.dictionary_encode()
        del terms
        code, n = coded.indices.to_numpy(), len(coded.dictionary)
        first, group_of = _groups(batch)
        # Sorted by document and term, equal pairs stand together: one run is one document's occurrences.
        pairs, times = np.unique(doc * n + code, return_counts=True)
        key = group_of[pairs // n] * n + pairs % n
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        key = key[order][begins]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(first[key // n])) for c in GROUP]
            + [coded.dictionary.take(pa.array(key % n)), pa.array(np.add.reduceat(times[order], begins)),
               pa.array(np.diff(begins, append=len(order)))],
            [*GROUP, "term", "count", "docs"])


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A row of each different group, and each row's group."""
    lang, source = (batch.column(c).dictionary_encode() for c in GROUP)
    both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    _, first, group_of = np.unique(both, return_index=True, return_inverse=True)
    return first, group_of


def _difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q) of two columns of whole numbers up to 10^9 + 1."""
    return F.call_function("div", (p - q) * (p - q), q)


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """In billionths, as decimals: a count times 10^9 can exceed 64 bits."""
    share = F.call_function("div", F.lit(10**9).cast("decimal(19,0)") * (count + 1).cast("decimal(19,0)"),
                            (total + terms).cast("decimal(19,0)"))
    return share + 1


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      digest=F.xxhash64) -> DataFrame:
    """Rows of two kinds per language and source, by `part`:

    * `pair`: `item` is another source of the language and `value` how far this source is from it, over all terms;
    * `term`: `item` is one of the `TOP_TERMS` terms that set the source apart from its language most.

    `rank` counts from 1 within a source and part, greatest values first, equal ones by the bytes of the item.
    `digest` is the 64-bit hash that stands for a term."""
    rows = docs.select(*(text_of(c).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = stored(rows.mapInArrow(_counted, "lang string, source string, term string, count bigint, docs bigint")
                     .withColumn("digest", digest("term")), "terms")
    groups = rows.select(*GROUP).distinct()

    # Two of a billion different terms share a 64-bit digest with a chance of 1 in 37, so this table stays tiny.
    shared = F.broadcast(stored(counted.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("most"))
                                .where(F.col("least") != F.col("most")).select("digest", F.lit(True).alias("shared")), "shared"))
    split = counted.join(shared, "digest", "left").withColumn("split", F.when(F.col("shared"), F.col("term")).otherwise(""))
    sums = stored(split.groupBy(*GROUP, "digest", "split").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "counts")
    kept = stored(sums.groupBy(*TERM).agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= MIN_DOCS).drop("docs"), "kept-terms")
    used = stored(sums.drop("docs").join(kept, TERM), "used-terms")

    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = used.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("bigint")
    sources = stored(groups.join(of_lang, "lang", "left").join(totals, GROUP, "left").fillna(0, ["terms", "lang_total", "total"])
                     .withColumn("unused", F.when(F.col("terms") > 0, _probability(zero, F.col("total"), F.col("terms")))
                                 .cast("bigint")), "sources")
    likely = stored(used.join(sources, GROUP).select(
        *GROUP, "digest", "split", "unused", _probability(F.col("count"), F.col("total"), F.col("terms")).cast("bigint").alias("p"),
        _probability(F.col("in_lang"), F.col("lang_total"), F.col("terms")).cast("bigint").alias("q")), "likely")
    return _pairs(sources, likely).unionByName(_terms(likely, split))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", F.col("value").cast("bigint"), F.row_number().over(order).alias("rank"))


def _pairs(sources: DataFrame, likely: DataFrame) -> DataFrame:
    """Every source beside the others of its language.

    With u and w the probabilities of a term that a source doesn't use, the sum over all terms is that of f(u, w), plus
    f(p, w) - f(u, w) for each term of the first source, f(u, q) - f(u, w) for each of the second, and for terms of both
    what then remains."""
    f = _difference
    other = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("w"))
    both = sources.select("lang", "source", "terms", F.col("unused").alias("u")).join(other, "lang").where(
        F.col("source") != F.col("item"))
    p, q, u, w = map(F.col, "pquw")
    # Few different counts occur, so a source's terms shrink to its probabilities before they meet other sources.
    spread = likely.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("n"))
    first = both.join(spread, GROUP).select(*GROUP, "item", (F.col("n") * (f(p, w) - f(u, w))).alias("more"))
    second = both.join(spread.toDF("lang", "item", "q", "n"), ["lang", "item"]).select(
        *GROUP, "item", (F.col("n") * (f(u, q) - f(u, w))).alias("more"))
    mine = likely.select(*TERM, "source", "p", F.col("unused").alias("u"))
    theirs = likely.select(*TERM, F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("w"))
    shared = mine.join(theirs, TERM).where(F.col("source") != F.col("item")).select(
        *GROUP, "item", (f(p, q) - f(p, w) - f(u, q) + f(u, w)).alias("more"))
    more = first.unionByName(second).unionByName(shared).groupBy(*GROUP, "item").agg(F.sum("more").alias("more"))
    return _ranked(both.join(more, [*GROUP, "item"], "left").withColumn(
        "value", F.coalesce(F.col("terms") * f(u, w), F.lit(0)) + F.coalesce("more", F.lit(0))), "pair")


def _terms(likely: DataFrame, split: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does. Text is joined to those that can be among the first,
    with all that tie with the last of them, as ties are settled by text."""
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    first = stored(likely.where(F.col("p") > F.col("q")).withColumn("value", _difference(F.col("p"), F.col("q")))
                   .withColumn("place", F.rank().over(by_value)).where(F.col("place") <= TOP_TERMS)
                   .select(*GROUP, "digest", "split", "value"), "first-terms")
    names = split.join(first.select("digest").distinct(), "digest", "left_semi").groupBy("digest", "split").agg(
        F.min("term").alias("item"))
    return _ranked(first.join(names, ["digest", "split"]), "term").where(F.col("rank") <= TOP_TERMS)
