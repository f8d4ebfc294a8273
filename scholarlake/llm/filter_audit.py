"""What each filter removes, for every order in which filters could be applied.

A filter that stands late finds documents that earlier ones have removed already. The
audit tells how many each one removes, finds too late, or alone would catch.

Only the set of filters that a document fails matters, so documents are counted by that
set first. The step that removes such a set in an order is a min-plus product: the least
position, in that order, of the filters in the set. These few counts are then scattered to
the steps of all orders.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.text import read_documents, whole_text

WORD = r"[^ \t-\r]+"
WEIGHTS = ["documents", "good", "toxic"]
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step at which each order removes each set of failed filters.

    `fails` has a row for each set, `positions` one for each order with the position of every
    filter. A set without filters gets the number of filters, which is no step.
    """
    cost = np.where(fails, 0, fails.shape[1])
    steps = np.full((len(fails), len(positions)), fails.shape[1])
    for at in range(fails.shape[1]):
        np.minimum(steps, cost[:, at, None] + positions[None, :, at], out=steps)
    return steps


def audit_orders(counts: pd.DataFrame, filters: list[str]) -> pd.DataFrame:
    """The report of one part from the weights of each set of failed filters."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1)
    fails = counts[filters].to_numpy(bool)
    steps = removal_steps(fails, positions)
    cells = (np.arange(len(orders)) * (size + 1) + steps).ravel()
    lost = {}
    for name in WEIGHTS:
        weights = counts[name].to_numpy(np.int64)
        scattered = np.zeros(len(orders) * (size + 1), np.int64)
        np.add.at(scattered, cells, np.repeat(weights, len(orders)))
        lost[name] = scattered.reshape(-1, size + 1)[:, :size]
    documents = counts["documents"].to_numpy(np.int64)
    removed = lost["documents"]
    alone = (fails & (fails.sum(axis=1, keepdims=True) == 1)).T @ documents
    shares = np.bincount(orders.ravel(), removed.ravel(), size).astype(np.int64)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (documents.sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": ((fails.T @ documents)[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": lost["good"].ravel(),
            "toxic_lost": lost["toxic"].ravel(),
            "shapley": shares[orders].ravel(),
        }
    )


def audit_filters(rows: DataFrame, filters: list[str]) -> DataFrame:
    """Report on every order of `filters`, each a boolean column that is true where a row fails.

    `rows` also has `part`, the group to report on, and the weights documents, good and toxic
    (null: 0). Filters are named by one letter. A null in a filter's column is no failure, a null part is
    the empty string. An order of n filters gives n rows for each part; an empty table none.
    """
    keys = [F.coalesce("part", F.lit("")).alias("part")]
    keys += [F.coalesce(f, F.lit(False)).alias(f) for f in filters]
    counts = rows.groupBy(*keys).agg(*[F.coalesce(F.sum(w), F.lit(0)).alias(w) for w in WEIGHTS])
    return counts.groupBy("part").applyInPandas(lambda part: audit_orders(part, filters), REPORT)


def text_failures(text: Column) -> dict[str, Column]:
    """Which documents are too short (A), repetitive (B), in capitals (C) or hold signs of markup (D)."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * F.lit(100).cast("long") > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Failure counts of `docs` (doc_id, text, lang), ready for `audit_filters`.

    Besides the filters of `text_failures`, E fails every copy of a text but the one with the
    smallest doc_id. A null text is empty. A null doc_id comes after all others and has no
    label; of repeated rows, one can be the first copy. A doc_id that `labels` (doc_id, quality,
    toxic) lists several times is good or toxic if any of its rows says so.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    text = whole_text("text")
    failures = text_failures(text)
    checked = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *[fails.alias(name) for name, fails in failures.items()],
    )
    kind = ["part", *failures, "good", "toxic"]
    # Copies of a text differ in part and labels only, so even a very common text gives few rows.
    texts = (
        checked.join(marks, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("digest", *kind)
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first_id"),
        )
    )
    firsts = texts.groupBy("digest").agg(F.min(F.struct("first_id", *kind)).alias("first"))
    first = [F.col(f"first.{name}").alias(name) for name in kind]
    moved = firsts.select(*first, F.explode(F.array(F.lit(False), F.lit(True))).alias("E")).select(
        *kind, "E", F.when(F.col("E"), -1).otherwise(1).cast("long").alias("documents")
    )
    counted = texts.select(*kind, F.lit(True).alias("E"), "documents").unionByName(moved)
    weights = [(F.col("documents") * F.col(name)).alias(name) for name in ("good", "toxic")]
    return counted.select("part", *failures, "E", "documents", *weights)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters over all documents, by language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit_filters(document_failures(read_documents(spark, data_dir), labels), list("ABCDE"))
