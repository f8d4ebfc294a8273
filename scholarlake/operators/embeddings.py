"""Short vectors of works, close for works that are close in meaning.

Terms are hashed to a fixed number of features. Works as weighted features are projected to the
directions in which they differ most, found by one randomized pass over all works (latent semantic
analysis), so works that share no term but related ones come close too. What all tasks share has a
fixed size, however many works and terms there are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.search import terms
from scholarlake.sources.tables import store

FEATURES = 1 << 16
DIRECTIONS = 128  # a vector has twice as many elements
# Weight of the plain random projection beside the learned one. It tells works apart whose terms
# the learned directions don't cover.
PLAIN = 0.1
COMPARED = 20_000  # works that the closeness of a pair is judged against


def _weighted(features: pa.Array, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """The different features of each work with their tf-idf weights, of norm 1; None without any."""
    for found in features:
        feature, times = np.unique(found.values.to_numpy(), return_counts=True)
        weight = (1 + np.log(times)) * rarity[feature]
        yield (feature, weight / np.linalg.norm(weight)) if len(feature) else None


def _directions(works: DataFrame, rarity: np.ndarray, start) -> np.ndarray:
    """Orthogonal directions, one column each, that keep most of the works' features."""

    def related(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FEATURES, DIRECTIONS))
        for batch in batches:
            for work in _weighted(batch["features"], rarity):
                if work:
                    feature, weight = work
                    sums[feature] += np.outer(weight, weight @ start.value[feature])
        used = np.flatnonzero(sums.any(axis=1))
        for at in range(0, len(used), 4096):
            own = used[at : at + 4096]
            columns = [pa.array(column) for column in sums[own].T]
            yield pa.RecordBatch.from_arrays([pa.array(own), *columns], ["feature", *names])

    names = [f"d{i}" for i in range(DIRECTIONS)]
    schema = "feature long, " + ", ".join(f"{name} double" for name in names)
    summed = works.mapInArrow(related, schema).groupBy("feature").agg(*[F.sum(name).alias(name) for name in names])
    found = summed.orderBy("feature").toArrow()  # at most FEATURES rows
    spread = np.zeros((FEATURES, DIRECTIONS))
    spread[found["feature"].to_numpy()] = np.column_stack([found[name].to_numpy() for name in names])
    # The symmetric inverse root makes columns orthogonal and changes little when their sums do.
    size, turn = np.linalg.eigh(spread.T @ spread)
    return spread @ (turn / np.sqrt(np.maximum(size, 0) + 1e-9 * size.sum() + 1e-30)) @ turn.T


def embed_works(works: DataFrame, folder: str) -> DataFrame:
    """(work_id, vector) of every work, from its title and abstract.

    Vectors have norm 1; their dot product tells how close two works are. Case and white space don't
    matter. A work without a letter or digit has a null vector. ``folder`` keeps the hashed terms.
    """
    spark = works.sparkSession
    telling = F.filter(terms(F.concat_ws(" ", "title", "abstract")), lambda t: t.rlike(r"[\p{L}\p{N}]"))
    hashed = F.transform(telling, lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)))
    works = store(works.select("work_id", hashed.alias("features")), folder)

    counts = works.select(F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").count()
    counts = counts.toArrow()  # at most FEATURES rows
    rarity = np.zeros(FEATURES)
    rarity[counts["feature"].to_numpy()] = np.log1p(works.count() / counts["count"].to_numpy())

    rng = np.random.default_rng(1)
    start = rng.standard_normal((FEATURES, DIRECTIONS), dtype=np.float32) / np.float32(np.sqrt(DIRECTIONS))
    learned = _directions(works, rarity, spark.sparkContext.broadcast(start))
    both = spark.sparkContext.broadcast(np.hstack([learned, PLAIN * start]).astype(np.float32))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [work and work[1] @ both.value[work[0]] for work in _weighted(batch["features"], rarity)]
            vectors = [None if v is None else (v / np.linalg.norm(v)).astype(np.float32) for v in vectors]
            column = pa.array(vectors, pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["work_id"], column], ["work_id", "vector"])

    return works.mapInArrow(project, "work_id long, vector array<float>")


def closeness_report(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """(checked, close, share): pairs of works in both directions, and those that are close.

    The second work of a pair is close to the first if fewer than 1 % of all works are closer. Beyond
    ``COMPARED`` works that share is estimated from so many of them, chosen by hash.
    """
    known = vectors.where("vector is not null")
    sample = known.orderBy(F.xxhash64("work_id")).limit(COMPARED).toArrow()
    others = np.array(sample["vector"].to_pylist(), np.float32).reshape(len(sample), 2 * DIRECTIONS)
    names = sample["work_id"].to_numpy()
    shared = vectors.sparkSession.sparkContext.broadcast((names, others))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, others = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                a, b = (np.array(part[side].to_pylist(), np.float32) for side in ("a", "b"))
                closer = a @ others.T > np.sum(a * b, axis=1)[:, None] + 1e-6
                closer &= names != part["work_id"].to_numpy()[:, None]
                yield pa.RecordBatch.from_arrays([pa.array(closer.sum(axis=1) < 0.01 * len(names))], ["close"])

    back = pairs.select(F.col("other_id").alias("work_id"), F.col("work_id").alias("other_id"))
    both = pairs.select("work_id", "other_id").unionByName(back)
    sides = both.join(known.withColumnRenamed("vector", "a"), "work_id")
    sides = sides.join(known.select(F.col("work_id").alias("other_id"), F.col("vector").alias("b")), "other_id")
    return (
        sides.mapInArrow(judge, "close boolean")
        .agg(F.count(F.lit(1)).alias("checked"), F.count_if("close").alias("close"))
        .withColumn("share", F.try_divide("close", "checked"))
    )
