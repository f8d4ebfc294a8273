"""Related-paper recommendations from the text of titles and abstracts.

Each work (all versions of a paper share one) is represented by its latest
version's title and abstract, tokenized into lower-case words and weighted by
tf-idf over the whole collection. A 64-bit SimHash of the weighted terms
summarizes the text; the Hamming distance of two signatures estimates the angle
between the tf-idf vectors. Signatures that are equal in some segment of their bits
are compared. The more works there are, the longer the segments; a segment that too
many signatures share is split by the bits that follow it. Works with the same
signature are compared as one, so no bucket ever pairs up all works of a large group.
While candidates are sought, a work is a number, its place in the order of work ids.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import work_id
from scholarlake.functions.time import parse_instant
from scholarlake.session import new_work_dir
from scholarlake.sources.tables import store

SIGNATURE_BITS = 64
SEGMENTS = 16  # starts of segments, evenly spaced over the signature
CROWDED = 2000  # signatures that are still all compared with each other
FURTHER_BITS = 3
TOP_K = 5
SENT_TERMS = 500_000  # term weights that are still sent to every task, about 20 MB
PLACE_BITS = 56  # a candidate is one long: its distance, then its place
NO_WORK = np.iinfo(np.int64).max
# Digits and punctuation separate words.
WORD = r"[^\p{L}]+"


def _latest_works(kept: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("work_id").orderBy(
        parse_instant(F.col("updated")).desc_nulls_last(), F.col("id").desc()
    )
    works = kept.select(work_id(F.col("id")).alias("work_id"), "id", "updated", "title", "summary")
    return (
        works.withColumn("_r", F.row_number().over(ordered))
        .where("_r = 1")
        .select("work_id", "title", "summary")
    )


def signatures(kept: DataFrame, sent_terms: int = SENT_TERMS) -> DataFrame:
    """(work_id, signature): each work's SimHash as a long.

    Texts are split once, and the counts of their terms stored. Up to `sent_terms` weights
    go to the counts, which then stay where they are. More weights meet the counts by term;
    the weighted terms of a work are brought together before they are summed, as the sums of
    a single term would take far more room than the term.
    """
    word = F.explode(F.split(F.lower(F.concat_ws(" ", "title", "summary")), WORD))
    counts = (
        _latest_works(kept)
        .select("work_id", word.alias("word"))
        .groupBy("work_id", F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    counts = store(counts, new_work_dir(kept.sparkSession, "signatures"))
    n_works = counts.select("work_id").distinct().count()
    tf = counts.where("term IS NOT NULL")
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("term", F.log((n_works + 1) / (F.col("df") + 1)).alias("idf")).checkpoint()
    few = idf.count() <= sent_terms
    weighted = tf.join(F.broadcast(idf) if few else idf.hint("merge"), "term").select(
        "work_id", "term", ((1 + F.log("tf")) * F.col("idf")).alias("w")
    )
    if not few:
        weighted = weighted.repartition("work_id")
    h = F.col("term")
    sums = [
        F.sum(F.when(F.shiftright(h, b).bitwiseAND(1) == 1, F.col("w")).otherwise(-F.col("w"))).alias(
            f"_b{b}"
        )
        for b in range(SIGNATURE_BITS)
    ]
    per_work = weighted.groupBy("work_id").agg(*sums)
    bits = [
        F.when(F.col(f"_b{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        for b in range(SIGNATURE_BITS)
    ]
    return per_work.select("work_id", reduce(Column.bitwiseOR, bits).alias("signature"))


def _buckets(heads: DataFrame, crowded: int) -> DataFrame:
    """`heads` once for each segment start, with the `bucket` of signatures to compare."""
    step = SIGNATURE_BITS // SEGMENTS
    turned = [
        F.shiftleft("signature", at).bitwiseOR(F.shiftrightunsigned("signature", SIGNATURE_BITS - at))
        if at
        else F.col("signature")
        for at in range(0, SIGNATURE_BITS, step)
    ]
    rest = heads.select("signature", "works", F.posexplode(F.array(*turned)).alias("segment", "turned"))
    length = max(0, (heads.count() // crowded).bit_length())
    done = None
    while True:
        start = F.shiftrightunsigned("turned", SIGNATURE_BITS - length) if length else F.lit(0).cast("long")
        keyed = rest.withColumn("bucket", F.struct("segment", F.lit(length).alias("length"), start.alias("start")))
        full = keyed.groupBy("bucket").count().where(F.col("count") > crowded).select("bucket").checkpoint()
        split = length < SIGNATURE_BITS and not full.isEmpty()
        fit = keyed.join(F.broadcast(full), "bucket", "left_anti") if split else keyed
        done = fit if done is None else done.unionByName(fit)
        if not split:
            return done.select("bucket", "signature", "works")
        rest = keyed.join(F.broadcast(full), "bucket", "left_semi").drop("bucket").checkpoint()
        length = min(SIGNATURE_BITS, length + FURTHER_BITS)


def _nearest(buckets: DataFrame, k: int) -> DataFrame:
    """(signature, found): the k nearest works with other signatures, for each signature of a bucket."""

    def compare(bucket: pa.Table) -> pa.Table:
        own, works = bucket["signature"].to_numpy(), bucket["works"].combine_chunks()
        sizes = works.value_lengths().to_numpy()
        places = np.full((len(own), sizes.max()), NO_WORK)
        places[np.arange(sizes.max()) < sizes[:, None]] = works.flatten().to_numpy()
        order = np.argsort(places[:, 0])  # of equal distances the smaller work comes first
        own, places = own[order], places[order]
        count = min(k, len(own) - 1)
        at_all = np.arange(len(own))
        near = np.zeros((len(own), count), int)
        for at in range(0, len(own) if count else 0, 256):
            rows = at_all[at : at + 256]
            order = np.bitwise_count((own[rows, None] ^ own).view(np.uint64)).astype(int) * len(own) + at_all
            order[rows - at, rows] = np.iinfo(int).max
            near[rows] = np.partition(order, count - 1)[:, :count]
        distance, other = np.divmod(near, len(own))
        found = np.sort((distance[:, :, None] << PLACE_BITS | places[other]).reshape(len(own), -1))[:, :k]
        ends = np.cumsum((found != NO_WORK).sum(axis=1), dtype=np.int32)
        lists = pa.ListArray.from_arrays(np.append(np.int32(0), ends), found[found != NO_WORK])
        return pa.table({"signature": own, "found": lists})

    return buckets.groupBy("bucket").applyInArrow(compare, "signature long, found array<long>")


def paper_recommendations(kept: DataFrame, k: int = TOP_K, crowded: int = CROWDED) -> DataFrame:
    """(work_id, rank, related_work_id, similarity): the k most similar works found per work.

    similarity = 1 - 2 * hamming / 64 estimates the cosine of the tf-idf vectors
    (1 for the same text, about 0 for unrelated texts). Up to `crowded` different
    signatures are all compared with each other.
    """
    works = signatures(kept).checkpoint()
    works = works.orderBy("work_id").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # Of works with one signature, only the first k + 1 can be among anyone's k most similar.
    same = Window.partitionBy("signature").orderBy("place")
    heads = (
        works.withColumn("_r", F.row_number().over(same))
        .where(F.col("_r") <= k + 1)
        .groupBy("signature")
        .agg(F.array_sort(F.collect_list("place")).alias("works"))
        .checkpoint()
    )
    found = (
        _nearest(_buckets(heads, crowded), k)
        .unionByName(heads.withColumnRenamed("works", "found"))  # at distance 0
        .repartition("signature")
        .groupBy("signature")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
        .select("signature", F.slice("found", 1, k + 1).alias("found"))  # one may be the work itself
    )
    others = F.slice(F.filter("found", lambda o: o != F.col("place")), 1, k)
    related = works.join(found, "signature").select("work_id", F.posexplode(others).alias("_at", "_other"))
    distance = F.shiftright("_other", PLACE_BITS)
    return (
        related.withColumn("place", F.col("_other").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
        .join(works.select("place", F.col("work_id").alias("related_work_id")), "place")
        .select(
            "work_id",
            (F.col("_at") + 1).alias("rank"),
            "related_work_id",
            (1 - 2 * distance / F.lit(SIGNATURE_BITS)).cast("double").alias("similarity"),
        )
    )
