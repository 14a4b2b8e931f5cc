"""Toxicity by compression distance.

Two zstandard dictionaries are made, one trained on ordinary text and one of the word beginnings that
mark toxic text. Every window of a text is compressed once with the ordinary dictionary and once with the
toxic one laid over it; what the second saves, in bytes, tells how much of the window is toxic wording.
Windows without a marking word can match pieces inside ordinary words, so their savings are weighed apart:
they tell how much a text saves by accident. The largest savings of a document's windows are turned into a
probability by a logistic curve fitted on the labelled documents.

Nulls and empty texts have no windows and get the score of a document without savings. Texts of any
length are scored whole, window by window. Repeated rows get equal scores; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.llm.text import text_of

WORD = re.compile(r"[^\W\d_]+")
#: Words of one window. Long enough to hide the fixed cost of a frame, short enough that one toxic
#: word shows.
WINDOW = 8
#: Level 12 searches the dictionary thoroughly; lower levels miss short matches.
LEVEL = 12
#: Characters of the shortest word beginning that can mark toxic text.
SHORTEST = 4
#: The chance that any word beginning at all is taken for a mark by accident.
CHANCE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the word beginnings that mark toxic text, and the calibration: weights of the
    largest and second largest saving of windows with a marking word and of the largest of other windows,
    then the intercept."""

    ordinary: bytes
    toxic: bytes
    marks: frozenset[str]
    weights: tuple[float, float, float, float]


def _windows(text: str) -> list[bytes]:
    words = WORD.findall(text.lower())
    return [_window(words, i) for i in range(0, len(words), WINDOW)]


def _window(words: list[str], at: int) -> bytes:
    return f" {' '.join(words[at:at + WINDOW])} ".encode()


class _Lengths:
    """Compressed length of a window under one dictionary."""

    def __init__(self, content: bytes):
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_dict_id=False, write_checksum=False)
        self.compress = zstandard.ZstdCompressor(dict_data=raw, compression_params=params).compress

    def __call__(self, window: bytes) -> int:
        return len(self.compress(window))


def _savings(texts, model: ToxicityModel) -> np.ndarray:
    """For each text the largest and second largest saving of windows that hold a word with a marking beginning,
    and the largest of its other windows, in bytes; 0 where there is none."""
    plain, toxic = _Lengths(model.ordinary), _Lengths(model.toxic + model.ordinary)
    ends = range(min(map(len, model.marks), default=0), max(map(len, model.marks), default=-1) + 1)

    @lru_cache(100_000)
    def marks(word: str) -> bool:
        return any(f"{word} "[:end] in model.marks for end in ends)

    out = np.zeros((len(texts), 3))
    for row, text in zip(out, texts):
        words = WORD.findall((text or "").lower())
        marked = set(filter(marks, set(words)))
        first = second = other = 0
        for at in range(0, len(words), WINDOW):
            window = _window(words, at)
            saved = plain(window) - toxic(window)
            if marked.isdisjoint(words[at:at + WINDOW]):
                if saved > other:
                    other = saved
            elif saved > second:
                first, second = max(first, saved), min(first, saved)
        row[:] = first, second, other
    return out


def _probability(savings: np.ndarray, weights) -> np.ndarray:
    z = savings @ np.asarray(weights[:-1]) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _beginnings(texts) -> Counter:
    """In how many texts each word beginning stands; a whole word is one that ends with a space.
    A word counts only in surroundings that no earlier text had, so copies of a text add nothing."""
    seen, count = set(), Counter()
    for text in texts:
        words = ["", *WORD.findall(text.lower()), ""]
        new = {c[1]: None for c in zip(words, words[1:], words[2:]) if hash(c) not in seen}
        seen.update(map(hash, zip(words, words[1:], words[2:])))
        count.update({f"{word} "[:end] for word in new for end in range(min(SHORTEST, len(word) + 1), len(word) + 2)})
    return count


def _marks(toxic: Counter, ordinary: Counter) -> dict[str, int]:
    """Word beginnings that more toxic texts have than chance explains, and in how many they stand.

    The evidence for each is a bound on the probability of its count (Chernoff's, which holds for rare
    ones too), compared with `CHANCE` shared among all that are tried. How strong other words are plays
    no part, so a frequent language doesn't hide a rare one. Of a word's beginnings the one with most
    evidence stands for it, the longest of equals."""
    share = toxic.total() / max(toxic.total() + ordinary.total(), 1)
    if not 0 < share < 1:
        return {}
    evidence = {}
    for start, n in toxic.items():
        other = ordinary[start]
        if n * (1 - share) > other * share:
            rate = n / (n + other)
            evidence[start] = n * math.log(rate / share) + (other and other * math.log((1 - rate) / (1 - share)))
    least = math.log(len(toxic) / CHANCE)
    marks = {}
    for word in toxic:
        if word.endswith(" "):
            best = max((word[:end] for end in range(1, len(word) + 1)), key=lambda s: (evidence.get(s, 0), len(s)))
            if evidence.get(best, 0) >= least:
                marks[best] = toxic[best]
    return marks


def _dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Newton's method with a small ridge, which keeps separable classes finite."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = 4000, dictionary_bytes: int = 4096,
                 max_windows: int = 200_000) -> ToxicityModel:
    """Learn from at most `per_class` labelled documents of each class, those with the smallest
    hashed ids. This sample is all that reaches the driver. The ordinary dictionary is trained on at most
    `max_windows` windows of it, picked by checksum. Rows with a null label are left out.
    Without any toxic example nothing is ever toxic."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
    texts = {}
    for y in (0, 1):
        # Ids are picked before texts are read, so only the sample's texts reach the driver.
        picked = known.where(F.col("y") == y).select("id").orderBy(F.xxhash64("id"), "id").limit(per_class)
        found = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(picked, "id", "left_semi")
        texts[y] = [row.text for row in found.collect()]
        texts[y].sort()
    marks = _marks(_beginnings(texts[1]), _beginnings(texts[0]))
    if not marks:
        return ToxicityModel(b" ", b" ", frozenset(), (0.0, 0.0, 0.0, -5.0))
    windows = [w for t in texts[0] for w in _windows(t)]
    if len(windows) > max_windows:
        windows = sorted(windows, key=zlib.crc32)[:max_windows]
    ordinary = _dictionary(windows or [b" "], dictionary_bytes, 16)
    toxic = "".join(f" {mark}" for mark in sorted(marks, key=lambda m: (marks[m], m))).encode()
    model = ToxicityModel(ordinary, toxic, frozenset(marks), (0.0, 0.0, 0.0, 0.0))
    x = _savings(texts[0] + texts[1], model)
    y = np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])])
    return replace(model, weights=_fit_logistic(x, y))


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that the text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_probability(_savings(texts, model), model.weights))

    return score(F.col(text_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below `threshold`, with their own columns only."""
    kept = docs.withColumn("_toxicity", toxicity_score(model, text_col))
    return kept.where(F.col("_toxicity") < threshold).drop("_toxicity")
