"""Divergence between sources against the same figures in SQL, also when terms share their digests."""

from __future__ import annotations

import random
import re

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from medianfold.llm.divergence import source_divergence, terms_of
from medianfold.llm.duckdb_sql import SOURCE_DIVERGENCE_SQL


def _rows() -> list[tuple]:
    """Made-up documents: frequent and rare words, unknown languages and sources, a source with a third of all rows,
    one without any term and a language in which no term is frequent enough."""
    rng = random.Random(8)
    words = [a + b for a in ["The", "éT", "東", "zz", "Q"] for b in ["", "a", "Bc", "ü", "x", "yy", "k"]]
    rows = []
    for i in range(300):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "B", "é", None])
        some = words[:25] if source == "hot" else words[rng.randrange(20):]
        rows.append((i, " -_7".join(rng.choices(some, k=rng.choice([0, 1, 5, 60]))), rng.choice(["en", "en", "de", None]), source, "clash"))
    rows += rows[:9] + [(900, "only here", "xx", "a", ""), (901, None, "xx", "b", ""), (902, "12 34", "en", "mute", ""),
                        (903, "long " * 50_000, "en", "a", "")]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, digest string"


def test_terms_of():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aZ é東@[`{\x7f\x80 9", k=rng.choice([0, 1, 12]))) for _ in range(500)]
    found, doc = terms_of(pa.array(["skipped", *texts])[1:])
    want = [(i, m.translate(str.maketrans("AZ", "az"))) for i, t in enumerate(texts)
            for m in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    assert list(zip(doc.tolist(), found.to_pylist())) == want
    assert len(terms_of(pa.array(["", ""]))[0]) == 0 == len(terms_of(pa.array([], pa.string()))[0])


def test_against_sql(spark):
    rows = _rows()
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "digest"])
    want = sorted(duckdb.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert len(documents) == len(rows) and {w[2] for w in want} == {"pair", "term"}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    few_digests = lambda term: F.pmod(F.xxhash64(term), F.lit(7))
    for digest in (F.xxhash64, few_digests):
        assert sorted(map(tuple, source_divergence(docs, digest=digest).collect())) == want


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
