"""Quality rules as a short-circuit cascade.

Each rule names the texts that it rejects. On a sample of the table every rule's cost and the share of
texts that it rejects are estimated, and the rules are ordered by rejection per cost, so that most
poor texts are settled by the cheapest test and later rules never run on them. The order changes the
time taken and which rule is named for a text that several reject, never the verdict.

Null and empty texts have no words and fail the rule on length. Words, characters and lines are
counted over whole texts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.llm.text import bind, text_of, windows_of, words_of


@dataclass(frozen=True)
class Rule:
    """`rejects` must be true for poor texts and may be null for none."""

    name: str
    rejects: Column


def count_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint")


def count_word_chars(words: Column) -> Column:
    return F.char_length(F.array_join(words, "")).cast("bigint")


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def _beside_equal(items: Column, key) -> Column:
    """The items of a sorted array whose neighbour on either side has an equal key."""
    def equal(x: Column, other: Column) -> Column:
        return F.coalesce(key(other) == key(x), F.lit(False))

    return F.filter(items, lambda x, i: equal(x, F.get(items, i - 1)) | equal(x, F.get(items, i + 1)))


def count_repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside a run of `window` words that the text has more than once, the first included.

    Windows are compared by 64-bit hashes. A first sort holds half of each hash and the window's place
    in one integer, which is fast; only windows that it finds beside an equal half are sorted by their
    full hashes. The places of equal ones, in order, tell how many words they cover.
    """
    place = F.lit((1 << 31) - 1)

    def halves(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << 31)).bitwiseOR(i.cast("bigint"))))

    def places(hashes: Column) -> Column:
        likely = bind(halves(hashes), lambda s: _beside_equal(s, lambda x: F.shiftright(x, 31)))
        full = F.array_sort(F.transform(likely, lambda x: F.struct(
            F.get(hashes, x.bitwiseAND(place).cast("int")).alias("h"), x.bitwiseAND(place).cast("int").alias("i"))))
        return F.sort_array(F.transform(bind(full, lambda s: _beside_equal(s, lambda x: x["h"])), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, k: F.least(F.lit(window), x - F.coalesce(F.get(at, k - 1), x - window)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return bind(bind(words, lambda w: windows_of(w, window)), lambda hashes: bind(places(hashes), covered)).cast("bigint")


def count_varied_words(words: Column, block: int = 1000) -> Column:
    """The different words of each block of `block` words, added up over the whole text. Their share of
    all words doesn't fall with the text's length, as that of the whole text's different words does."""
    def varied(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(w) / block).cast("int"))
        return F.aggregate(starts, F.lit(0), lambda total, i: total + F.size(
            F.array_distinct(F.slice(w, i * block + 1, F.lit(block)))))

    return bind(words, varied).cast("bigint")


#: Letters of scripts that put no spaces between words.
UNSPACED = "[" + "".join(f"\\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "]+"


def default_rules() -> list[Rule]:
    """Junk shows as symbols glued to words, shouting, few different words, or words no language
    has. Scripts without spaces have no word length, so their letters don't count as too long."""
    n, text, words = F.col("n_words"), F.col("text"), F.col("words")
    length = F.col("word_chars") / F.greatest(n, F.lit(1))
    spaced = F.char_length(F.regexp_replace(F.array_join(words, ""), UNSPACED, ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("shouting", F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit(""))) > 0.2 * n),
        Rule("few_words", count_varied_words(words) < 0.2 * n),
        Rule("word_length", (length < 2) | ((length > 20) & (spaced > 20 * n))),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per second over at most `sample_rows` rows, best first. Each rule runs twice,
    as the first run compiles it, and what a job takes without any rule is left out of its time."""
    sample = docs.limit(sample_rows).persist()

    def timed(test: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(test)).first()[0]
        return time.perf_counter() - began, rejected

    try:
        total = max(sample.count(), 1)
        idle = min(timed(F.col("n_words") < 0)[0] for _ in range(3))
        gain = {}
        for rule in rules:
            seconds, rejected = min(timed(rule.rejects) for _ in range(2))
            gain[rule.name] = (rejected + 0.5) / total / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: (-gain[r.name], r.name))


def failed_rule(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects the text, null if none does. Later rules aren't
    evaluated."""
    return F.coalesce(*(F.when(r.rejects, F.lit(r.name)) for r in rules), F.lit(None).cast("string"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] | None = None, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row per document: the id, the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    and `n_repeat_words`; `base_failed` for too few words or too many repeated ones; `kept`, false for
    those and for texts that a rule rejects; and `failed_rule`.

    Rules see the columns `text`, `words` (an array) and all counts."""
    text, words = F.col("text"), F.col("words")
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    counted = (docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
               .withColumn("words", words_of(text))
               .select("id", "text", "words", F.size(words).cast("bigint").alias("n_words"),
                       count_word_chars(words).alias("word_chars"), count_symbols(text).alias("n_symbols"),
                       count_repeated_lines(text).alias("n_dup_lines"),
                       count_repeated_words(words).alias("n_repeat_words"))
               .withColumn("base_failed", (n_words < min_words) | (repeated > max_repeated * n_words)))
    ordered = order_rules(counted, default_rules() if rules is None else rules)
    return (counted.withColumn("failed_rule", F.when(~F.col("base_failed"), failed_rule(ordered)))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule"))
