"""Text columns shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    `lower` does the same on pure ASCII text and is several times as fast as
    `translate`, which handles the rest.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def row_key(doc_id: Column, text_digest: Column) -> Column:
    """Names a row by its id and text, so repeated and null ids stay apart."""
    return F.concat_ws(":", doc_id.cast("string"), text_digest)


def keep_rows(docs: DataFrame, keys: DataFrame, text_digest: Column) -> DataFrame:
    """The rows of `docs` that `keys` names by `row_key`, one each, with all columns."""
    return (
        docs.withColumn("_row_key", row_key(F.col("doc_id"), text_digest))
        .join(keys.toDF("_row_key"), "_row_key", "left_semi")
        .dropDuplicates(["_row_key"])
        .drop("_row_key")
    )
