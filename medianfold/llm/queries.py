"""The operators as jobs over a folder of stored tables: each takes (spark, folder) and works on a
whole table."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medianfold.llm import byte_bpe, divergence, embedding_dups, line_dedup, mixing, near_dups, personal_data, quality, repeated_passages, token_files, toxicity, whitening
from medianfold.llm.text import stored
from medianfold.session import run_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@cache
def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary's rank file, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@cache
def read_tokenizer(folder: str | None = None) -> str:
    """The definition of the tokenizer for stored token ids, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of the id, from which no label is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain finds, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("plain_spans", 256).alias("base_sha256"), "spans", "n_disguised")


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines common on its host."""
    pages = _table(spark, folder, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.page_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(stored(pages, "page-text"), "host")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, as their number and digests of the ids and of what they decode to."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), read_ranks())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix by source weights takes, and into which shards."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the held-out labels."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(spark, folder, docs)
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def with_length(docs: DataFrame) -> DataFrame:
    """The documents with `n_chars` set to the length of their text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by pairs of words."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links by cosine and its group."""
    return embedding_dups.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words outside passages that occur elsewhere, as counts and a digest."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to files and reads them back: where each starts, how many it has and
    their checksum."""
    out = run_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), out, read_tokenizer(), END_OF_DOCUMENT)
    return token_files.with_checksums(token_files.read_tokens(spark, out)).select("doc_id", "start", "n_tokens", "ids_crc32")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language are from each other in their words, and each source's own words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading principal components, scaled to unit variance. `deviation` is null where it
    exceeds 64 bits; `deviation_sum` always holds it."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    return white.withColumnRenamed("deviation", "deviation_sum").select(
        "vec_id", "component", "n", F.col("deviation_sum").try_cast("bigint").alias("deviation"), "whitened", "explained",
        "identity_error", "deviation_sum")
