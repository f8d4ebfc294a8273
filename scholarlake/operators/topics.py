"""Research topics of works, found from their vectors and named by their telling terms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.operators.search import terms
from scholarlake.sources.tables import store

TOPICS = 64
NAMED_BY = 10


def work_topics(works: DataFrame, vectors: DataFrame, folder: str, topics: int = TOPICS) -> DataFrame:
    """(work_id, topic, terms) of every work, from its text and its vector (``embeddings.embed_works``).

    ``terms`` are up to ten terms that are more frequent in the works of the topic than elsewhere, most
    telling first. A work without any term has no topic; works of marks alone, which have no vector,
    share one. ``folder`` keeps the intermediate rows.
    """
    known = vectors.where("vector is not null").withColumn("vector", array_to_vector("vector"))
    if known.isEmpty():
        found = vectors.select("work_id", F.lit(None).cast("int").alias("topic"))
    else:
        model = KMeans(k=topics, seed=1, distanceMeasure="cosine", featuresCol="vector", predictionCol="topic").fit(known)
        found = model.transform(known).select("work_id", "topic")
    words = F.array_distinct(terms(F.concat_ws(" ", "title", "abstract"))).alias("words")
    placed = works.select("work_id", words).join(found, "work_id", "left")
    topic = F.when(F.size("words") > 0, F.coalesce("topic", F.lit(topics))).cast("long")
    placed = store(placed.withColumn("topic", topic), f"{folder}/placed")

    used = placed.select("topic", F.explode("words").alias("term")).groupBy("topic", "term")
    used = store(used.agg(F.count(F.lit(1)).alias("own")), f"{folder}/used")
    sizes = placed.where("topic is not null").groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    lift = F.col("own") * F.lit(placed.count()) / (F.col("all") * F.col("size"))
    most = Window.partitionBy("topic").orderBy(F.desc("telling"), "term")
    names = (
        used.join(used.groupBy("term").agg(F.sum("own").alias("all")), "term")
        .join(sizes, "topic")
        .where(lift >= 1)
        .withColumn("telling", F.col("own") / F.col("size") * F.log(lift))
        .withColumn("place", F.row_number().over(most))
        .where(F.col("place") <= NAMED_BY)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("terms"))
    )
    return placed.join(names, "topic", "left").select("work_id", "topic", "terms")


def topic_report(topics: DataFrame, pairs: DataFrame) -> DataFrame:
    """(checked, same, share): pairs whose works both have a topic, and those that have the same one."""
    known = topics.where("topic is not null").select("work_id", "topic")
    other = known.select(F.col("work_id").alias("other_id"), F.col("topic").alias("other_topic"))
    return (
        pairs.join(known, "work_id")
        .join(other, "other_id")
        .agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("topic") == F.col("other_topic")).alias("same"))
        .withColumn("share", F.try_divide("same", "checked"))
    )
