"""Passages that occur more than once in a corpus, and texts without them.

A window is a run of `WINDOW` words. A word goes if a window over it has the same words as a window that
starts anywhere else, in the same document or another.

Comparing all windows would move a row per word. Instead each window names an anchor: among its short
runs of words the one with the smallest hash. Equal windows have equal anchors at equal places, and
neighbouring windows mostly share theirs, so they form a segment of about 14 windows.

1. Segments whose anchor occurs once in the corpus hold no repeated window. Most end here.
2. A segment whose whole text occurs elsewhere is repeated in full.
3. What is left has a repeated anchor but other words around it, as at the edge of a copied passage. One
   segment of each distinct text is taken apart into windows, which are counted.

All windows of a segment contain its anchor, so its repeated windows cover one unbroken range of words.

Every count is summed before it is moved and every table of keys is joined to the rows, so a passage in
a third of all documents never gathers in one task. Null and empty texts have no words. Ids must be
unique. Texts are compared by hashes of twice 64 bits, anchor and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.llm.text import bind, stored, text_of, words_of

WINDOW = 35
ANCHOR = 8
#: Words handled at once inside a task.
BLOCK = 400_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Runs:
    """Hashes of any run of words in a block, from sums over its beginnings."""

    def __init__(self, words: np.ndarray):
        steps = np.full(len(words) + 1, BASE)
        steps[0] = 1
        self.back = np.full(len(words) + 1, INVERSE)
        self.back[0] = 1
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(_mixed(words) * np.multiply.accumulate(steps)[:-1], out=self.sums[1:])
        self.back = np.multiply.accumulate(self.back)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        run = (self.sums[end] - self.sums[start]) * self.back[start]
        return _mixed(run + (end - start).astype(np.uint64)).view(np.int64)


def _anchors(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the place of its anchor, the leftmost of equals, and the hashes of all runs of
    `anchor` words."""
    n = len(words) - anchor + 1
    hashes = _mixed(words[:n])
    for k in range(1, anchor):
        hashes = hashes * BASE + words[k:k + n]
    hashes = _mixed(hashes)

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    places, width, runs = np.arange(n), 1, window - anchor + 1
    while 2 * width <= runs:
        places, width = lower(places[:-width], places[width:]), 2 * width
    if width < runs:
        places = lower(places[:width - runs], places[runs - width:])
    return places, hashes.view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with together about BLOCK words, those words, and where each row's begin."""
    for batch in batches:
        offsets = batch.column("words").offsets.to_numpy()
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(offsets, offsets[at] + BLOCK, "right")) - 1, at + 1)
            words = batch.column("words").values.to_numpy(zero_copy_only=False)[offsets[at]:offsets[to]]
            yield batch.slice(at, to - at), words.view(np.uint64), offsets[at:to + 1] - offsets[at]
            at = to


def _hashed_words(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _segments(docs: DataFrame, kind: str, window: int, anchor: int) -> DataFrame:
    """Each document's windows as segments: the first window's `start`, the number `n` of windows, the
    `anchor` and the hash `body` of all their words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts in _blocks(batches):
            if len(words) < window:
                continue
            places, hashes = _anchors(words, window, anchor)
            row = np.repeat(np.arange(rows.num_rows), np.diff(starts))[:len(places)]
            whole = np.flatnonzero(np.arange(len(places)) + window <= starts[row + 1])
            if not len(whole):
                continue
            new = np.flatnonzero((np.diff(places[whole], prepend=-1) != 0) | (np.diff(row[whole], prepend=-1) != 0))
            first = whole[new]
            n = np.diff(np.append(new, len(whole)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(row[first])), pa.array((first - starts[row[first]]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(hashes[places[first]]),
                 pa.array(_Runs(words)(first, first + n + window - 1))], ["id", "start", "n", "anchor", "body"])

    return docs.select("id", _hashed_words(F.col("text")).alias("words")).mapInArrow(
        cut, f"id {kind}, start int, n int, anchor bigint, body bigint")


def _windows(docs: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """The windows of chosen segments: `anchor` and `body` of the segment, the window's place `at` in it
    and the hash `window` of its words."""
    chosen = segments.groupBy("id").agg(F.collect_list(F.struct("start", "n", "anchor", "body")).alias("chosen"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts in _blocks(batches):
            lists = rows.column("chosen")
            row = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            start, n, anchor, body = (c.to_numpy() for c in lists.flatten().flatten())
            of = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            first = (starts[row] + start)[of] + at
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[of]), pa.array(body[of]), pa.array(at.astype(np.int32)),
                 pa.array(_Runs(words)(first, first + window))], ["anchor", "body", "at", "window"])

    return docs.join(chosen, "id").select(_hashed_words(F.col("text")).alias("words"), "chosen").mapInArrow(
        split, "anchor bigint, body bigint, at int, window bigint")


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """For documents (`id`, `text`) with repeated windows: `id` and `ranges`, the covered words as structs
    of `first` and `end` (exclusive), in order. Ranges may touch or overlap; both ends only rise."""
    kind = docs.schema["id"].dataType.simpleString()
    segments = stored(_segments(docs, kind, window, anchor), "segments")
    # Tables of keys are written before they are joined: a join of two plain tables can split a key that
    # holds very many rows.
    shared = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1), "anchors")
    likely = stored(segments.join(shared, "anchor", "left_semi"), "shared-segments")
    bodies = stored(likely.groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "start")).alias("one"), F.first("n").alias("n")), "bodies")
    varied = stored(bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("bodies")).where(F.col("bodies") > 1), "varied")
    edges = bodies.join(varied, "anchor", "left_semi").select("one.*", "n", "anchor", "body")
    windows = stored(_windows(docs, edges, window), "windows")
    again = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)
    part = (windows.join(again, ["anchor", "window"], "left_semi").groupBy("anchor", "body")
            .agg(F.min("at").alias("low"), F.max("at").alias("high")))
    whole = F.col("times") > 1
    covered = stored(bodies.join(part, ["anchor", "body"], "left").where(whole | F.col("low").isNotNull())
               .select("anchor", "body", F.when(whole, 0).otherwise(F.col("low")).alias("low"),
                       F.when(whole, F.col("n") - 1).otherwise(F.col("high")).alias("high")), "covered")
    ranges = likely.join(covered, ["anchor", "body"]).select("id", F.struct(
        (F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high") + window).alias("end")).alias("r"))
    return ranges.groupBy("id").agg(F.sort_array(F.collect_list("r")).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             anchor: int = ANCHOR) -> DataFrame:
    """One row per document: the id, `n_words`, `n_removed`, and `kept_text`, the words left joined by
    single spaces."""
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    ranges = repeated_ranges(texts.where(F.col("id").isNotNull()), window, anchor)

    def left(words: Column) -> Column:
        # The words between the end of each range and the beginning of the next.
        stops = F.array_append("ranges", F.struct(F.size(words).alias("first"), F.size(words).alias("end")))
        gaps = F.transform(stops, lambda r, i: bind(
            F.coalesce(F.get("ranges", i - 1)["end"], F.lit(0)),
            lambda end: F.slice(words, end + 1, F.greatest(r["first"] - end, F.lit(0)))))
        return F.when(F.col("ranges").isNull(), words).otherwise(F.flatten(gaps))

    words, kept = F.col("words"), F.col("kept")
    return (texts.join(ranges, "id", "left").select("id", "ranges", words_of(F.col("text")).alias("words"))
            .select("id", F.size(words).cast("bigint").alias("n_words"), left(words).alias("kept"))
            .select(F.col("id").alias(id_col), "n_words", (F.col("n_words") - F.size(kept)).alias("n_removed"),
                    F.array_join(kept, " ").alias("kept_text")))
