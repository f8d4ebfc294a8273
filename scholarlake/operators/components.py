"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import new_work_dir


SALTS = 64  # tasks that may share the links of one node


def _with_least(links: DataFrame) -> DataFrame:
    """`links` with the smallest b of each a as `least`.

    The links of a node are spread over up to `SALTS` keys, and its smallest neighbour
    goes to just those keys, so a node that most links share never fills one task.
    """
    salted = links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    parts = salted.groupBy("a", "salt").agg(F.min("b").alias("least"))
    least = parts.groupBy("a").agg(F.min("least").alias("least"), F.collect_list("salt").alias("salts"))
    return salted.join(least.select("a", "least", F.explode("salts").alias("salt")), ["a", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    near = _with_least(edges)
    moved = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(near.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges`, a table of pairs a and b.

    The component is its smallest node; self-links and repeated links do no harm.
    Alternates large-star and small-star steps, which pull every component into a
    star around its smallest node in a number of rounds that grows with the
    logarithm of the graph's size, whatever its diameter. Each round is written to
    the shared checkpoint folder, so lineage stays short and no executor is needed
    to keep it.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links.where("a > b").distinct().write.parquet(f"{folder}/round=0")
    seen, turn = None, 0
    while True:
        links = spark.read.parquet(f"{folder}/round={turn}")
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        _small_star(_large_star(links)).distinct().write.parquet(f"{folder}/round={turn}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
