"""Jobs over a catalog of works (the ``catalog_works`` table of a data folder)."""

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.affiliations import complete_affiliations, inference_report
from scholarlake.operators.embeddings import closeness_report, embed_works
from scholarlake.operators.topics import topic_report, work_topics
from scholarlake.session import new_work_dir
from scholarlake.sources.tables import read_table, store


def affiliation_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the affiliations; the share inferred rightly is stored beside them as ``report``."""
    root = new_work_dir(spark, "affiliation_completion")
    works = read_table(spark, data_dir, "catalog_works")
    completed = store(complete_affiliations(works, f"{root}/authorships"), f"{root}/completed")
    inference_report(completed).write.json(f"{root}/report")
    return completed


def work_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for each work; how many works read together are close is stored beside them as ``report``."""
    root = new_work_dir(spark, "work_embeddings")
    vectors = store(embed_works(read_table(spark, data_dir, "catalog_works"), f"{root}/features"), f"{root}/vectors")
    closeness_report(vectors, read_table(spark, data_dir, "read_pairs")).write.json(f"{root}/report")
    return vectors


def work_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of each work; how many works read together share one is stored beside them as ``report``."""
    root = new_work_dir(spark, "work_topics")
    works = read_table(spark, data_dir, "catalog_works")
    vectors = store(embed_works(works, f"{root}/features"), f"{root}/vectors")
    topics = store(work_topics(works, vectors, root), f"{root}/topics")
    topic_report(topics, read_table(spark, data_dir, "read_pairs")).write.json(f"{root}/report")
    return topics
