"""Pairs of authors and of categories on one paper."""

from scholarlake.operators.analytics import coauthor_pairs


def test_author_keys_are_built_once_for_a_paper(spark):
    # Made-up papers for the test.
    rows = [("p1", ["A", "B", "C", "A", None]), ("p2", ["B", "A"]), ("p3", ["C"]), ("p4", []), ("p5", None)]
    pairs = coauthor_pairs(spark.createDataFrame(rows, "id string, authors array<string>"))
    assert sorted(r.n_papers for r in pairs.collect()) == [1, 1, 2]
    assert all(r.contributor_a < r.contributor_b for r in pairs.collect())
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1
