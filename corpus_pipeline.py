"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder), the documents that the stage before kept and the folder of
stored tables, and returns the documents that it keeps; the last returns their tokens. `run` writes
every stage's result as Parquet into a new folder under `spark.checkpoint.dir` and reads it again, so
a lost executor costs one stage's tasks, never the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medianfold.llm import byte_bpe, line_dedup, mixing, near_dups, queries, toxicity
from medianfold.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, folder, docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines common across a source leave its documents; `n_chars` follows the text."""
    return queries.with_length(line_dedup.drop_boilerplate(docs, "source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_dups.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, in shuffled output order."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids."""
    return byte_bpe.encode_documents(docs, queries.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
