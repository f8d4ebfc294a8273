"""Main text of web pages, found by gradient-boosted trees over the blocks of a page.

Each block gets the chance that it holds main text if its parent does, from the density of
its subtree, its tag and names, its depth and its siblings. Blocks are then chosen
together: a block can only stay if its parent stays, and of all such choices the likeliest
one is taken.

The trees are trained with Spark ML on `TRAINING_PAGES` labelled pages, whose texts come
from a sample of about `SAMPLED_PAGES` of the given pages. They are small, so they go along
with each task, and every page is read once, whole, without a shuffle.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.dom import Page, tokens
from scholarlake.llm.layouts import KEPT, labelled_page
from scholarlake.llm.words import by_bytes
from scholarlake.session import new_work_dir

SAMPLED_PAGES = 200
SAMPLED_TEXT = 2000  # characters of a page that may lend its text to training pages
TRAINING_PAGES = 1000
TREES, DEPTH = 30, 5
PAGES_AT_ONCE = 200


class Trees:
    """Boosted trees as arrays, evaluated for many rows at once, and the odds of tokens."""

    def __init__(self, nodes: pd.DataFrame, weights: list[float], odds: dict[str, float]):
        self.weights, self.odds = weights, odds
        self.trees = []
        for _, tree in nodes.sort_values(["tree", "id"]).groupby("tree"):
            columns = ["left", "right", "feature", "threshold", "prediction"]
            self.trees.append([tree[c].to_numpy() for c in columns])

    def chances(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, (left, right, feature, threshold, prediction) in zip(self.weights, self.trees):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                down = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(left[at] < 0, at, np.where(down, left[at], right[at]))
            total += weight * prediction[at]
        return 1 / (1 + np.exp(-2 * total))


def choose(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest set of blocks in which every block's parent is in the set too."""
    safe = np.clip(chances, 1e-6, 1 - 1e-6)
    stay, go = np.log(safe).tolist(), np.log(1 - safe).tolist()
    for block in range(len(parents) - 1, 0, -1):
        stay[parents[block]] += max(stay[block], go[block])
    kept = np.zeros(len(parents), bool)
    for block, parent in enumerate(parents):
        kept[block] = (parent < 0 or kept[parent]) and stay[block] > go[block]
    return kept


def _token_odds(labelled: list[tuple[Page, np.ndarray, np.ndarray]]) -> dict[str, float]:
    """Logarithm of kept to dropped blocks for each token."""
    counts: dict[str, list[int]] = defaultdict(lambda: [1, 1])
    for page, kept, asked in labelled:
        for at in np.flatnonzero(asked).tolist():
            for token in tokens(page.tags[at], page.names[at]):
                counts[token][int(kept[at])] += 1
    return {token: math.log(stay / go) for token, (go, stay) in counts.items()}


def _labelled_rows(texts: list[str]) -> tuple[pd.DataFrame, dict[str, float]]:
    """Features and labels of the blocks of training pages, and the odds of tokens in them."""
    rng, labelled = random.Random(1), []
    for _ in range(TRAINING_PAGES):
        source = labelled_page(rng, texts)
        marked = Page(source.replace(KEPT, 'role="kept"'))
        kept = np.array(["kept" in name.split() for name in marked.names])
        kept[0] = True
        asked = kept[np.maximum(marked.parents, 0)]  # the parent decides for all others
        labelled.append((Page(source.replace(KEPT, "")), kept, asked))
    odds = _token_odds(labelled)
    values = np.concatenate([page.features(odds)[asked] for page, _, asked in labelled])
    labels = np.concatenate([kept[asked] for _, kept, asked in labelled]).astype(float)
    return pd.DataFrame({"values": values.tolist(), "label": labels}), odds


def train(pages: DataFrame) -> Trees:
    """Trees trained on pages laid out from texts of `pages`."""
    spark = pages.sparkSession
    share = min(1.0, SAMPLED_PAGES / max(1, pages.count()))
    drawn = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sources = pages.where(drawn).select("html").limit(2 * SAMPLED_PAGES).collect()
    texts = []
    for (source,) in sources:
        page = Page(source or "")
        words = page.text(np.ones(len(page.tags), bool))[:SAMPLED_TEXT]
        texts += [words[at : at + 400].strip() for at in range(0, len(words), 400)]
    texts = [t for t in texts if t] or ["Text of a page."]
    blocks, odds = _labelled_rows(texts)
    rows = spark.createDataFrame(blocks).select(array_to_vector("values").alias("features"), "label")
    rows = rows.coalesce(1)  # a few megabytes, read again for every level of every tree
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows)
    path = f"{new_work_dir(spark, 'html_text')}/trees"
    model.write().save(path)
    split = F.col("nodeData.split")
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        "nodeData.prediction",
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        split.featureIndex.alias("feature"),
        F.coalesce(F.get(split.leftCategoriesOrThreshold, F.lit(0)), F.lit(0.0)).alias("threshold"),
    )
    return Trees(nodes.toPandas(), list(model.treeWeights), odds)


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages`: page_id, url, text and n_chars.

    White space inside the text is a single space. A null or empty page, or one without
    main text, has an empty text. Repeated rows are read row by row; other columns are
    ignored.
    """
    trees = train(pages)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 2):
            texts = []
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                group = [Page(source) for source in batch.column(2)[at : at + PAGES_AT_ONCE].to_pylist()]
                chances = trees.chances(np.concatenate([page.features(trees.odds) for page in group]))
                ends = np.cumsum([len(page.tags) for page in group])
                for page, own in zip(group, np.split(chances, ends)):
                    texts.append(page.text(choose(page.parents, own)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    found = rows.mapInArrow(extracted, rows.select("page_id", "url").schema.add("text", "string"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
