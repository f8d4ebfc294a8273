"""Inferred affiliations of made-up works, and of the catalog where they are known."""

import datetime as dt

from scholarlake.operators.affiliations import complete_affiliations, inference_report
from scholarlake.plans.catalog import affiliation_completion_job
from scholarlake.sources.tables import read_table

WORKS = "work_id long, published date, authorships array<struct<name: string, affiliation: string>>"


def inferred(spark, tmp_path, works):
    rows = [(i, dt.date(2024, month, 5), team) for i, (month, team) in enumerate(works)]
    frame = spark.createDataFrame(rows, WORKS)
    result = complete_affiliations(frame, str(tmp_path / "rows")).collect()
    return {(r.work_id, r.author_order): (r.affiliation, r.inferred, r.completed) for r in result}


def test_hints(spark, tmp_path):
    found = inferred(spark, tmp_path, [
        (1, [("Éva Moser", "North"), None, ("Jo Lind", "South")]),
        (2, [("  MOSER,  Éva ", " - "), ("Jo Lind", None)]),
        (3, [("Only Once", "Far")]),
        (3, [(None, None), ("", None)]),
        (4, []),
        (4, None),
    ])
    assert found == {
        (0, 1): ("North", "South", "North"),  # only the co-author's is left without its own
        (0, 3): ("South", "North", "South"),
        (1, 1): (None, "North", "North"),
        (1, 2): (None, "South", "South"),
        (2, 1): ("Far", None, "Far"),
        (3, 1): (None, None, None),
        (3, 2): (None, None, None),
    }


def test_own_affiliation_has_no_influence(spark, tmp_path):
    places = [f"Place {i}" for i in range(14)]
    works = [(1 + i % 6, [("A. Same", place), ("B. Other", places[i % 3])]) for i, place in enumerate(places * 2)]
    before = inferred(spark, tmp_path, works)
    for at in (0, 9, 27):
        for new in (None, "Place 13", "Elsewhere"):
            month, (first, second) = works[at]
            changed = works[:at] + [(month, [(first[0], new), second])] + works[at + 1 :]
            assert inferred(spark, tmp_path, changed)[at, 1][1] == before[at, 1][1]


def test_most_known_affiliations_are_inferred(spark, sf_mid):
    completed = affiliation_completion_job(spark, sf_mid)
    report = inference_report(completed).first()
    assert report.checked > 500 and report.share > 0.85
    works = read_table(spark, sf_mid, "catalog_works")
    assert completed.count() == works.selectExpr("explode(authorships) as a").where("a is not null").count()
