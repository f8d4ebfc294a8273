"""Exact deduplication by distributed most-significant-digit radix partitioning.

Every text is written as its byte length followed by its bytes. Rounds split the
rows by the next bytes of that string until a group has one member or its texts
have ended, so texts are equal because all their bytes are, not because a digest
is. With the length in front no text is a prefix of another, and nearly every
row that has no copy leaves after the first round; only rows that still share
all bytes so far are carried on. Digits grow from round to round, so the number
of rounds grows with the logarithm of the longest copied text.

A group is counted by partial aggregation and joined back to its rows, so a text
that a third of all rows share is never gathered in one task: adaptive execution
splits its partition of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.llm.text import ascii_lower, keep_rows, read_documents, row_key, whole_text
from scholarlake.session import new_work_dir

FIRST_DIGIT_BYTES = 40  # eight of length, then text
DIGIT_GROWTH = 16
LARGEST_DIGIT_BYTES = 1 << 20


def _split(rows: DataFrame, width: int) -> DataFrame:
    """One radix round: regroup `rows` by their next `width` bytes."""
    cut = rows.select(
        "doc_id", "text_sha256", "path", "rest", F.substring("rest", 1, width).alias("digit")
    )
    groups = cut.groupBy("path", "digit").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("doc_id", "text_sha256")).alias("leader"),
    )
    ended = (F.col("group_size") == 1) | (F.octet_length("rest") <= width)
    return cut.join(groups, ["path", "digit"]).select(
        "doc_id",
        "text_sha256",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        # A group is named by its largest row.
        row_key(F.col("leader.doc_id"), F.col("leader.text_sha256")).alias("path"),
        F.when(~ended, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
    )


def exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group the rows of `docs` whose texts are equal after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (largest id of the group),
    group_size, kept and text_sha256 (of the lower-cased text). A null text is the
    empty text; a null id sorts below all others. Where the largest id of a group
    stands on several equal rows, one of them is kept. An empty table gives an
    empty result; other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact_copies")
    text = ascii_lower(whole_text(text_column))
    length = F.unhex(F.lpad(F.hex(F.octet_length("text")), 16, "0"))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.lit("").alias("path"),
        F.concat(length, F.col("text").cast("binary")).alias("rest"),
    )
    width, rounds = FIRST_DIGIT_BYTES, []
    while True:
        rounds.append(f"{folder}/round={len(rounds)}")
        _split(rows, width).write.parquet(rounds[-1])
        rows = spark.read.parquet(rounds[-1]).where("rest is not null")
        if rows.isEmpty():
            break
        width = min(width * DIGIT_GROWTH, LARGEST_DIGIT_BYTES)
    done = (
        spark.read.parquet(*rounds)
        .where("rest is null")
        .select("doc_id", "keep_id", "group_size", "text_sha256")
    )
    repeat = F.row_number().over(
        Window.partitionBy("doc_id", "text_sha256").orderBy("group_size")
    )
    return done.withColumn("repeat", repeat).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without exact copies; all columns stay."""
    kept = exact_copies(docs).where("kept")
    keys = kept.select(row_key(F.col("doc_id"), F.col("text_sha256")))
    return keep_rows(docs, keys, F.sha2(ascii_lower(whole_text("text")), 256))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of all documents."""
    return exact_copies(read_documents(spark, data_dir))
