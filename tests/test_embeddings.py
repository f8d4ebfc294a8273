"""Vectors and topics of works: odd texts, and quality against works that were read together."""

import os

import numpy as np
import pytest

from scholarlake.operators.embeddings import closeness_report, embed_works
from scholarlake.operators.topics import topic_report, work_topics
from scholarlake.plans.catalog import work_embeddings_job, work_topics_job
from scholarlake.sources.tables import read_table

from .conftest import data_root

WORKS = "work_id long, title string, abstract string"


@pytest.fixture(scope="module")
def catalog_dir():
    """Enough works and pairs to judge quality by."""
    return os.path.join(data_root(), "sf0.1")


def test_odd_works(spark, tmp_path):
    texts = [
        ("Dark Matter", "halo of stars"),
        ("dark  MATTER", "\n halo OF stars "),
        ("", ""),
        (" - ", "?!"),
        ("हिन्दी", None),
        ("7", ""),
        ("́", ""),  # a mark alone
        ("star " * 50_000, " ".join(map(str, range(50_000)))),
    ]
    works = spark.createDataFrame([(i, *text) for i, text in enumerate(texts)], WORKS)
    vectors = embed_works(works, str(tmp_path / "features")).checkpoint()
    found = {r.work_id: r.vector for r in vectors.collect()}
    assert {i for i in found if found[i] is None} == {2, 3, 6}
    known = np.array([v for v in found.values() if v is not None])
    assert known.shape == (5, 256) and np.allclose(np.linalg.norm(known, axis=1), 1, atol=1e-3)
    assert np.allclose(found[0], found[1], atol=1e-3)
    assert np.dot(found[0], found[4]) < 0.5

    topics = {r.work_id: r for r in work_topics(works, vectors, str(tmp_path)).collect()}
    assert len(topics) == len(texts)
    assert topics[0].topic == topics[1].topic
    for i, topic in topics.items():
        assert (topic.topic is None) == (topic.terms is None) == (i in (2, 3))
        assert i in (2, 3) or 1 <= len(set(topic.terms)) == len(topic.terms) <= 10


def test_no_works(spark, tmp_path):
    works = spark.createDataFrame([], WORKS)
    vectors = embed_works(works, str(tmp_path / "features")).checkpoint()
    assert vectors.count() == work_topics(works, vectors, str(tmp_path)).count() == 0
    pairs = spark.createDataFrame([], "work_id long, other_id long")
    assert tuple(closeness_report(vectors, pairs).first()) == (0, 0, None)


def test_works_read_together_are_close(spark, catalog_dir):
    vectors = work_embeddings_job(spark, catalog_dir)
    report = closeness_report(vectors, read_table(spark, catalog_dir, "read_pairs")).first()
    assert report.checked > 1000 and report.share > 0.85


def test_works_read_together_share_topics(spark, catalog_dir):
    topics = work_topics_job(spark, catalog_dir)
    report = topic_report(topics, read_table(spark, catalog_dir, "read_pairs")).first()
    assert report.checked > 500 and report.share > 0.7
    sizes = [r["count"] for r in topics.groupBy("topic").count().collect()]
    assert max(sizes) < 0.1 * sum(sizes)

    works = read_table(spark, catalog_dir, "catalog_works").toPandas()
    texts = {w.work_id: set(f"{w.title} {w.abstract}".lower().split()) for w in works.itertuples()}
    rows = topics.collect()
    for topic in {r.topic for r in rows[:50]}:
        own = [r for r in rows if r.topic == topic]
        for term in own[0].terms:
            share = sum(term in texts[r.work_id] for r in own) / len(own)
            assert share >= sum(term in text for text in texts.values()) / len(texts)
