"""Stored token ids against the tokenizer's own encoding of whole texts, and what the files allow to skip."""

from __future__ import annotations

import glob
import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medianfold.llm import token_files
from medianfold.llm.queries import read_tokenizer

# Made-up texts: odd spaces, contractions at block ends, several scripts, a special token's name.
TEXTS = ["", None, " ", "we're  here \n\n now", "x<|endoftext|>y", "naïve été 東京 東京 ok", "it's we'll I've " * 3000,
         "a" * 5000, "word " * 4000, "\t\x00 end "]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_str(read_tokenizer())
    t.encode_special_tokens = True
    return t


def test_words_give_the_ids_of_the_whole_text(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 500)
    monkeypatch.setattr(token_files, "BLOCK_WORDS", 7)
    rng = random.Random(2)
    signs = ["a", "été", "'re", "'s", "'", " ", " ", "  ", "\n", "9", "²", "東", ".", "_", "\xa0", "\x85", "\x1c", "\u3000", "\u0301",
             "\u200b", "Ⅷ", "。", "か"]
    encoder = token_files.WordEncoder(tokenizer)
    for _ in range(800):
        texts = ["", *("".join(rng.choices(signs, k=rng.choice([0, 1, 40]))) for _ in range(8))]
        ids, sizes = token_files.encode_texts(encoder, pa.array(texts)[1:], 2)
        want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts[1:]]
        assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == [len(w) for w in want]


def test_round_trip(spark, tokenizer, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.choice(TEXTS), "clash", -1) for i in rng.sample(range(10_000), 400)]
    rows += [(None, "no id", "clash", -1), (rows[0][0], "same id", "clash", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, ids int").repartition(5)
    token_files.write_tokens(docs, f"{tmp_path}/t", read_tokenizer(), 2)
    stored = token_files.read_tokens(spark, f"{tmp_path}/t")
    got = token_files.with_checksums(stored).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, kept = 0, {(r[0], r[1]) for r in rows}
    want = {}
    for i, text in kept:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.setdefault(i, []).append((len(ids), crc32(np.array(ids, "<u4").tobytes())))
    for row in got:
        assert row.start == start and (row.n_tokens, row.ids_crc32) in want[row.doc_id]
        start += row.n_tokens
    assert sorted(tokenizer.decode(r.ids[:-1], skip_special_tokens=False) for r in stored.collect()) == sorted(
        r[1] or "" for r in rows)


def test_files_can_be_read_in_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_GROUP_BYTES", 64 << 10)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["ab", "cde", "f", "ghij"], k=400))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    token_files.write_tokens(docs, f"{tmp_path}/t", read_tokenizer(), 2)
    metas = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_path}/t/*.parquet")]
    columns = {m.row_group(0).column(c).path_in_schema: m.row_group(0).column(c) for m in metas for c in range(5)}
    assert sum(m.num_row_groups for m in metas) > len(metas)
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    few = token_files.read_tokens(spark, f"{tmp_path}/t").where("doc_id = 77").select("doc_id", "n_tokens")
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "ids" not in plan
    assert few.count() == 1


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/t", read_tokenizer(), 2)
    assert token_files.with_checksums(token_files.read_tokens(spark, f"{tmp_path}/t")).count() == 0
