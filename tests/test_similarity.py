"""Related papers of made-up works, compared with a search over all pairs."""

import random

import numpy as np

from scholarlake.operators.similarity import paper_recommendations, signatures

PAPERS = "id string, updated string, title string, summary string"


def test_nearly_all_of_the_most_similar_works_are_found(spark):
    rng = random.Random(5)
    subjects = [[f"{a}{b}" for a in rng.sample("bcdfghklmnprst", 6) for b in "aeiou"] for _ in range(12)]
    rows = [(f"w{i:04}", "", " ".join(rng.choices(subjects[i % 12], k=40)), "") for i in range(600)]
    rows += [(f"same{i:02}", "", "one text of many works", "") for i in range(40)]
    frame = spark.createDataFrame(rows, PAPERS)
    known = {r.work_id: r.signature for r in signatures(frame).collect()}
    names = sorted(known)
    own = np.array([known[n] for n in names])
    for crowded, least in ((2000, 1.0), (200, 0.9)):
        found = {}
        for r in paper_recommendations(frame, crowded=crowded).orderBy("work_id", "rank").collect():
            found.setdefault(r.work_id, []).append((r.related_work_id, r.similarity))
        right = 0
        for name in names:
            distance = np.bitwise_count((own ^ known[name]).view(np.uint64)).tolist()
            all_others = sorted((d, n) for d, n in zip(distance, names) if n != name)
            right += len({(n, 1 - d / 32) for d, n in all_others[:5]} & set(found[name]))
        assert right >= least * 5 * len(names)


def test_works_with_short_words_only(spark):
    rows = [("a", "", "go is it", ""), ("b", "", "go is it", "so"), ("c", "", "long words here", "")]
    assert {r.work_id for r in paper_recommendations(spark.createDataFrame(rows, PAPERS)).collect()} == {"a", "b", "c"}


def test_terms_stay_with_their_works_while_they_are_weighted(spark):
    rows = [(f"w{i}", "", f"word{'abcdefgh'[i % 8]} of some text", "text" * (i % 3)) for i in range(40)]
    frame = spark.createDataFrame(rows, PAPERS)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # Spark's guess at the size of the weights grows with the number of tasks
    try:
        few, many = signatures(frame), signatures(frame, sent_terms=0)
        plans = [s._jdf.queryExecution().executedPlan().toString() for s in (few, many)]
    finally:
        spark.conf.set(setting, usual)
    assert "SortMergeJoin" not in plans[0] and "SortMergeJoin" in plans[1]
    assert plans[1].index("partial_sum") < plans[1].index("Exchange")  # no sums of single terms are sent
    assert sorted(few.collect()) == sorted(many.collect())
