"""Corpus preparation as a sequence of stages over the documents table.

Each stage takes (spark, docs, data_dir) and returns the documents that it leaves, the last
one the training sequences. `run` writes every stage's result as Parquet and reads it back
for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.exact_dedup import drop_exact_copies
from scholarlake.llm.language import keep_identified, vocabulary_path
from scholarlake.llm.packing import packed_pieces, tokenizer_path
from scholarlake.llm.repeated_text import without_repeats
from scholarlake.llm.simhash import drop_near_copies
from scholarlake.llm.text import read_documents
from scholarlake.session import new_work_dir


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs, vocabulary_path())


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; n_chars counts what is left."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("language", in_known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("repeated_text", without_repeated_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; the result of the last one."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
