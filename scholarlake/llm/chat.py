"""Training texts from logged conversations.

Chat services often log a conversation anew after every turn, so that most logged
conversations are the beginning of a longer one. Each turn gets a rolling hash of the
conversation up to it. A conversation whose last hash is also the hash of an inner turn of
some other conversation is the beginning of that one, and an anti-join drops it. Of equal
conversations the one with the smallest id stays. Those left are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
PREFIX = ["turns", "hash", "hash2"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turns, hash, hash2, more): the hash of each conversation up to
    each turn, and how many turns follow. Repeated rows count once."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("turns"))
    so_far = Window.partitionBy("conv_id").orderBy("turns").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("conv_id").orderBy(F.desc("turns"))

    def rolling(seed: int) -> Column:
        # Null and empty texts differ; so does a text that moves to another turn.
        own = F.xxhash64(F.lit(seed), "turns", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.bit_xor(own).over(so_far)

    return placed.select(
        "conv_id", "turns", rolling(1).alias("hash"), rolling(2).alias("hash2"),
        (F.row_number().over(after) - 1).alias("more"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, snapshots) of conversations that no longer one begins with.

    `snapshots` counts the logged conversations that are equal to it, itself included.
    """
    prefixes = turn_prefixes(turns)
    whole = (
        prefixes.where("more = 0")
        .groupBy(*PREFIX)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots"))
    )
    inner = prefixes.where("more > 0").select(*PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("conv_id", "turns", "snapshots")


def rendered(role: Column, text: Column) -> Column:
    """One turn in the chat format; its marks inside a text are broken up by a space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_start\|>|im_end\|>)", "< |")
    name = F.coalesce(F.trim(role), F.lit("unknown"))
    return F.concat(F.lit(TURN_START), name, F.lit("\n"), plain, F.lit(TURN_END + "\n"))


def training_chats(turns: DataFrame) -> DataFrame:
    """One row for each maximal conversation: conv_id, turns, snapshots and the chat text.

    `turns` has conv_id, turn, role and text. Turns are ordered by number, nulls first,
    and ties by role and text. A null role is written as `unknown`, a null text as empty.
    Rows with a null conv_id belong to no conversation and are left out.
    """
    known = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(known)
    texts = (
        known.distinct()
        .join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("all"))
        .select("conv_id", F.array_join(F.transform("all", lambda t: rendered(t.role, t.text)), "").alias("chat"))
    )
    return kept.join(texts, "conv_id")


def training_chats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all conversations."""
    return training_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
