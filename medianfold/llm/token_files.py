"""Token ids as Parquet files from which single documents, or only their sizes, can be read.

`write_tokens` deals the documents to tasks by ranges of their id, so the files hold them in ascending
order, and encodes each text once. A row holds the document's id, the number of its file in that order
(`part`), where it starts among the tokens of the file (`first`), `n_tokens` and the list of `ids`.

* Token ids are stored as references to a dictionary, 16 bits or fewer for a vocabulary of 65,536; ids and
  positions, which rise, as packed differences.
* Row groups and pages are small and carry the least and greatest id, so a reader that asks for few documents
  skips the rest, and one that asks for sizes reads no tokens.

`read_tokens` adds `start`, the number of tokens in all documents before, from the totals of the files.

Null and empty texts hold only the end token. Ids are ordered with nulls first and rows of equal id by the
hash of their text; each row is written. An empty table gives an empty folder of tokens. Other columns don't
matter, whatever their names. Texts of any length are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medianfold.llm.text import text_of

#: Words looked up at a time, and words and ids that a Python process remembers.
BLOCK_WORDS = 1 << 19
KNOWN_WORDS, KNOWN_IDS = 500_000, 4_000_000
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 128 << 10
LETTER, SIGN, SPACE, PART, START = range(5)
#: What a byte of UTF-8 text can be: an ASCII letter, white space or other sign, the start of a longer character that is
#: never white space, or any other part of a longer character.
KIND = np.array([
    SPACE if chr(b) in "\t\n\v\f\r " else LETTER if chr(b).isalpha() and b < 128 else SIGN if b < 128
    else PART if b < 0xC3 or b in (0xE1, 0xE2, 0xE3) else START for b in range(256)], np.uint8)


def words_of_bytes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin in the bytes of texts that begin at `starts`.

    Byte-level splitting never joins a letter to a following sign or space, nor a sign to white space after it. It may
    join white space, so after a longer character, which can be some, a space begins a word only if the next character
    is none. Texts cut here have the ids of their words."""
    kind = KIND[text]
    before, here = kind[:-1], kind[1:]
    after = np.append(kind[2:], PART)
    begins = (before == LETTER) & ((here == SIGN) | (here == SPACE)) | (before == SIGN) & (here == SPACE) | (
        (before >= PART) & (here == SPACE) & (after != SPACE) & (after != PART))
    begins = np.append(False, begins)
    begins[starts] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encodes texts with a tokenizer, each different word once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token's name has one character per byte
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.code: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)), np.int32)

    def _learn(self, words: list[str]) -> None:
        """Words that end in a letter and begin with a space can stand together in one text, which takes half the time."""
        plain = [w for w in words if w[0] == " " and w[-1].isalpha()]
        single = [w for w in words if not (w[0] == " " and w[-1].isalpha())]
        ids = np.concatenate([self._ids(["".join(plain[at:at + 1000]) for at in range(0, len(plain), 1000)]), self._ids(single)])
        words = plain + single
        self.code.update(zip(words, range(len(self.code), len(self.code) + len(words))))
        word_ends = np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends) + 1
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def _lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has."""
        if len(self.code) > KNOWN_WORDS or len(self.ids) > KNOWN_IDS:
            self.forget()
        coded = words.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if new := [w for w in different if w not in self.code]:
            self._learn(new)
        which = np.fromiter(map(self.code.__getitem__, different), np.int64, len(different))[coded.indices.to_numpy()]
        first = self.ends[which]
        size = self.ends[which + 1] - first
        return self.ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())], size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        data = texts.buffers()[2]
        if bounds[0] == bounds[-1]:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        held = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        begins = words_of_bytes(held, bounds[:-1][np.diff(bounds) > 0] - bounds[0]) + bounds[0]
        edges = np.append(begins, bounds[-1]).astype(np.int32)
        found = [self._lookup(pa.StringArray.from_buffers(min(BLOCK_WORDS, len(begins) - at), pa.py_buffer(edges[at:]), data))
                 for at in range(0, len(begins), BLOCK_WORDS)]
        upto = np.concatenate([[0], np.cumsum(np.concatenate([size for _, size in found]))])
        return np.concatenate([ids for ids, _ in found]), np.diff(upto[np.searchsorted(begins, bounds)])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python process, so that its tasks share the words they know."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


def encode_texts(encoder: WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each followed by the end token, and how many each has with it."""
    ids, sizes = encoder.encode(texts)
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the token ids of all documents to the new folder `folder`. `tokenizer_json` is a tokenizer's
    definition; names of special tokens inside a text are encoded like other text."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary, 1 to 20 MB
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = word_encoder(shipped.value)
        part, first = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, sizes = encode_texts(encoder, batch.column("text"), end_id)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([part] * len(sizes), pa.int32()), pa.array(first + ends - sizes),
                     pa.array(sizes), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)],
                    ["id", "part", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    encoded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        encode, f"id {kind}, part int, first bigint, n_tokens bigint, ids array<int>")
    writer = encoded.withColumnRenamed("id", id_col).write
    for name, value in {
        "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES,
        f"parquet.enable.dictionary#{id_col}": "false", "parquet.enable.dictionary#first": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }.items():
        writer = writer.option(name, value)
    writer.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: their id, `start`, `n_tokens` and `ids`. Only the columns that are used are read, and a
    filter on the id skips row groups and pages."""
    stored = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row of two numbers per file: a million files are 16 MB.
    return (stored.join(F.broadcast(totals), "part").withColumn("start", F.col("_before") + F.col("first"))
            .drop("part", "first", "_before"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The documents with `ids_crc32`, the checksum of their ids as little-endian 32-bit integers, instead of the ids."""
    others = [c for c in tokens.columns if c != "ids"]
    schema = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in others)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [crc32(np.asarray(ids.values.to_numpy(), "<u4")) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(sums, pa.int64())],
                                             [*others, "ids_crc32"])

    return tokens.mapInArrow(check, f"{schema}, ids_crc32 bigint")
