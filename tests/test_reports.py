"""Repair of rejected lines, the monitoring table and resumed harvests on rows made up for the tests."""

import datetime as dt
import json

import pytest

from scholarlake.operators import graph
from scholarlake.operators.graph import author_disambiguation
from scholarlake.operators.history import papers_as_of
from scholarlake.operators.quality import repaired_lines, schema_validate
from scholarlake.plans import events as ev
from scholarlake.plans import harvest as hv
from scholarlake.plans import monitoring, normalize
from scholarlake.plans import records as rc
from scholarlake.sources.tables import read_table

DAY = dt.date(2024, 1, 2)
GOOD = {
    "id": "a", "title": "t", "summary": "s", "published": "", "updated": "", "doi": "",
    "primary_category": "", "journal_ref": "", "comment": "",
    "authors": ["A B"], "affiliations": [], "categories": ["x"],
}


def lines_of(spark, *records):
    rows = [("p", DAY, n, r if isinstance(r, str) else json.dumps(r)) for n, r in enumerate(records)]
    return spark.createDataFrame(rows, "path string, run_date date, line_no int, line string")


def without(name):
    return {k: v for k, v in GOOD.items() if k != name}


def test_rejected_lines_are_repaired_where_the_meaning_is_certain(spark, tmp_path):
    lines = lines_of(
        spark,
        GOOD,
        GOOD | {"id": "b", "authors": "A B; C D; "},
        GOOD | {"id": "c", "categories": {"term": "x"}, "doi": None},
        GOOD | {"id": "d", "categories": {"term": ""}},
        GOOD | {"id": "e", "categories": {"name": "x"}},
        without("id"),
        GOOD | {"id": "f", "updated": "yesterday", "authors": 5},
        '{"id": "g',
        without("categories") | {"id": "h", "affiliations": "Z"},
    )
    got = {r.line_no: r for r in ev.reprocess_rejected(lines, f"{tmp_path}/run").collect()}
    assert {n: r.violations for n, r in got.items()} == {
        1: [], 2: [], 3: [], 4: ["type:categories"], 5: ["empty_id"],
        6: ["bad_timestamp:updated", "type:authors"], 7: ["unparsable"], 8: [],
    }
    assert all(r.repaired == (r.violations == []) for r in got.values())
    assert (got[1].authors, got[2].categories, got[3].categories, got[8].categories) == (["A B", "C D"], ["x"], [], [])
    assert (got[4].categories, got[5].id, got[6].authors, got[7].id) == (None, "", None, None)
    papers = spark.read.parquet(f"{tmp_path}/run/tables/paper")
    assert {r.paper_id for r in papers.collect()} == {"a", "b", "c", "d", "h"}
    quarantine = spark.read.parquet(f"{tmp_path}/run/quarantine")
    assert {r.line_no for r in quarantine.collect()} == {4, 5, 6, 7}


def test_repair_leaves_accepted_lines_and_flags_the_others(spark, odd_dir):
    lines = read_table(spark, odd_dir, "record_lines")
    want = {(r.path, r.line_no): r.ok for r in schema_validate(lines).collect()}
    got = repaired_lines(lines).select("path", "line_no", "rejected", "violations").collect()
    assert {(r.path, r.line_no): not r.rejected for r in got} == want
    assert all(r.violations == [] for r in got if not r.rejected)


def test_monitoring_table_has_every_source(spark):
    other = DAY + dt.timedelta(days=1)
    log = spark.createDataFrame(
        [(1, DAY, 0, True, None), (1, DAY, 1000, False, None), (2, DAY, 0, True, None)],
        "run_id long, run_date date, start_index long, ok boolean, ts timestamp",
    )
    feed = b'<feed xmlns="http://www.w3.org/2005/Atom"/>'
    files = spark.createDataFrame(
        [("a.xml", DAY, feed, len(feed)), ("b.xml", DAY, b"<feed", 5), ("c.json", other, b"{}", 2)],
        "path string, run_date date, content binary, length long",
    )
    records = spark.createDataFrame(
        [(other, "a", "", ""), (other, "a", "", ""), (other, "", "", ""), (other, "", "", "")],
        "run_date date, id string, published string, updated string",
    )
    events = spark.createDataFrame(
        [("Parse ", dt.datetime(2024, 1, 2, 5), True, None, '{"jobRunState": "FAILED"}'), ("extra", dt.datetime(2024, 1, 2, 5), None, None, None)],
        "stage string, ts timestamp, is_error boolean, duration_s decimal(12,2), payload string",
    )
    table = monitoring.monitoring_dashboard(
        monitoring.stage_health(events), monitoring.stage_work(log, files, records)
    )
    assert {tuple(r) for r in table.collect()} == {
        (DAY, "harvest", 0, 0, 0, None, 2, 1, 0, 1),
        (DAY, "parse", 1, 1, None, "FAILED", 1, 1, 1, 0),
        (DAY, "extra", 1, 0, None, None, 0, 0, 0, 0),
        (other, "normalize", 0, 0, 0, None, 1, 2, 0, 0),
    }


def test_only_complete_resumed_runs_are_published(spark, tmp_path):
    other = DAY + dt.timedelta(days=1)
    full, last = "<feed>" + "<entry>" * 100, "<feed><entry>"
    pages = [
        (1, DAY, 0, 200, full), (1, DAY, 100, 503, None), (2, DAY, 100, 200, last),
        (3, other, 0, 200, full), (3, other, 100, 503, None), (4, other, 100, 200, full), (4, other, 200, 500, None),
    ]
    frame = spark.createDataFrame(pages, "run_id long, run_date date, start_index long, http_status int, body string")
    merged = hv.resume_harvest(frame, f"{tmp_path}/run").collect()
    assert {(r.run_id, r.start_index, r.source_run_id, r.complete) for r in merged} == {
        (2, 0, 1, True), (2, 100, 2, True), (4, 0, 3, False), (4, 100, 4, False),
    }
    published = spark.read.parquet(f"{tmp_path}/run/published").collect()
    assert {(r.run_id, r.start_index) for r in published} == {(2, 0), (2, 100)}
    manifests = spark.read.parquet(f"{tmp_path}/run/manifests").collect()
    assert {(r.run_id, r.status, r.resumed_from) for r in manifests} == {(2, "SUCCESS", 100), (4, "FAILED", 100)}


def test_current_state_of_the_history_is_the_merged_paper_table(spark, sf_small):
    history = rc.paper_history_job(spark, sf_small)
    merged = normalize.incremental_merge_job(spark, sf_small).drop("source_run_date")
    now = papers_as_of(history, "2100-01-01").select(*merged.columns)
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()


def test_a_term_is_found_in_few_files(spark, sf_mid):
    index = rc.search_index_job(spark, sf_mid)
    term = index.groupBy("term").count().orderBy("count", "term").first().term
    holding = index.where(index.term == term).select("_metadata.file_path").distinct().count()
    assert holding == 1


def test_names_on_one_paper_stay_apart_and_variants_meet(spark):
    papers = [
        ("p1", ["John Smith", "Jane Smith", "Ada Stone"]),
        ("p2", ["Jane Smith", "Ada Stone"]),
        ("p3", ["Maria Berg", "Tom Wood"]),
        ("p4", ["M. Berg", "Tom Wood"]),
        ("p5", ["Max Hill"]),
        ("p6", ["Mia Hill"]),
        ("p7", [" jane smith", "Tom Wood"]),
    ]
    frame = spark.createDataFrame(
        [(i, "", "", a, []) for i, a in papers],
        "id string, published string, updated string, authors array<string>,"
        " authorships array<struct<name string, affiliation string>>",
    )
    person = {r.name: r.person_id for r in author_disambiguation(frame, frame).collect()}
    assert person["Jane Smith"] == person[" jane smith"] != person["John Smith"]
    assert person["Maria Berg"] == person["M. Berg"]
    assert person["Max Hill"] != person["Mia Hill"]


def test_one_shared_coauthor_among_many_is_enough(spark):
    papers = []
    for n in range(20):
        for form in ("Maria", "M."):
            papers += [(f"{n} {form} {k}", [f"{form} Berg{n}", f"{form} Other{n}x{k}"]) for k in range(19)]
            papers.append((f"{n} {form}", [f"{form} Berg{n}", f"Tom Wood{n}"]))
    frame = spark.createDataFrame(
        [(i, "", "", a, []) for i, a in papers],
        "id string, published string, updated string, authors array<string>,"
        " authorships array<struct<name string, affiliation string>>",
    )
    person = {r.name: r.person_id for r in author_disambiguation(frame, frame).collect()}
    assert all(person[f"Maria Berg{n}"] == person[f"M. Berg{n}"] for n in range(20))


TEAMS = (
    "id string, published string, updated string, authors array<string>,"
    " authorships array<struct<name string, affiliation string>>"
)


def test_a_coauthor_shared_by_a_small_and_a_large_team_is_enough(spark):
    crowd = [f"{a}{b} Crowd{a}{b}" for a in "abcdef" for b in "ghijk"]
    papers = [("p1", ["Maria Berg", "Tom Wood"]), ("p2", ["M. Berg", "Tom Wood", *crowd]), ("p3", ["Mia Berg", "Al Hill"])]
    frame = spark.createDataFrame([(i, "", "", a, []) for i, a in papers], TEAMS)
    person = {r.name: r.person_id for r in author_disambiguation(frame, frame).collect()}
    assert person["Maria Berg"] == person["M. Berg"] != person["Mia Berg"]


def test_coauthors_are_not_listed_for_names_that_are_joined_already(spark, monkeypatch):
    monkeypatch.setattr(graph, "_shared_coauthors", lambda *_: pytest.fail("co-authors were listed"))
    papers = [(f"p{i}", "", "", [n, "Tom Wood"], [(n, "Some Institute")]) for i, n in enumerate(["Maria Berg", "M. Berg"])]
    frame = spark.createDataFrame(papers, TEAMS)
    person = {r.name: r.person_id for r in author_disambiguation(frame, frame).collect()}
    assert person["Maria Berg"] == person["M. Berg"] != person["Tom Wood"]
