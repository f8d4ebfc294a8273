"""Strict parsing of Atom documents: golden feed, set-aside documents and edge cases.

All feed text here is made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from scholarlake.functions import atom
from scholarlake.operators.parse import document_outcomes, entry_rows, parse_documents


def parse_feed(data):
    reason, count, entries = atom.parse_feed(data)
    entries = list(entries)
    assert count == len(entries)
    return reason is None, reason, entries


GOLDEN = """<feed xmlns="http://www.w3.org/2005/Atom" xmlns:ext="http://example.org/schemas/atom-ext">
  <title>Feed title, ignored</title>
  <entry>
    <id>http://example.org/abs/42v2</id>
    <title>  Joins &amp;&#10; Sorts </title>
    <summary>&#10; An abstract.&#9;</summary>
    <published>2024-01-02T03:04:05Z</published>
    <updated>2024-02-01T00:00:00Z</updated>
    <ext:doi>10.0000/42</ext:doi>
    <ext:primary_category term="cs.DB"/>
    <author><name>Ada</name></author>
    <author><name>Zoë</name><ext:affiliation>North</ext:affiliation><ext:affiliation>South</ext:affiliation></author>
    <author><name/><ext:affiliation>East</ext:affiliation></author>
    <category term="cs.DB"/><category/><category term="cs.DC"/><category term="cs.DB"/>
  </entry>
  <entry/>
</feed>"""

FIRST = {
    "id": "http://example.org/abs/42v2",
    "title": "Joins &\n Sorts",
    "summary": "An abstract.",
    "published": "2024-01-02T03:04:05Z",
    "updated": "2024-02-01T00:00:00Z",
    "doi": "10.0000/42",
    "primary_category": "cs.DB",
    "journal_ref": "",
    "comment": "",
    "authors": ["Ada", "Zoë"],
    "affiliations": ["North", "East"],
    "categories": ["cs.DB", "cs.DC", "cs.DB"],
    "authorships": [{"name": "Ada", "affiliation": None}, {"name": "Zoë", "affiliation": "North"}],
}


def test_golden_feed_fields():
    ok, reason, entries = parse_feed(GOLDEN.encode("utf-8"))
    assert ok and reason is None
    assert len(entries) == 2
    assert entries[0] == FIRST
    blank = entries[1]
    assert all(blank[k] == "" for k in ["id", "title", "summary", "published", "updated", "doi",
                                         "primary_category", "journal_ref", "comment"])
    assert blank["authors"] == [] and blank["affiliations"] == [] and blank["categories"] == []


@pytest.mark.parametrize(
    "data,reason",
    [
        (b"", "empty"),
        (b"<feed xmlns='http://www.w3.org/2005/Atom'>\xff\xfe</feed>", "not_utf8"),
        (GOLDEN.encode("utf-8")[:200], "malformed"),
        ((GOLDEN + "<html>junk</html>").encode("utf-8"), "malformed"),
        (b"   ", "malformed"),
    ],
    ids=["empty", "latin1", "truncated", "junk-tail", "blank"],
)
def test_documents_set_aside(data, reason):
    ok, why, entries = parse_feed(data)
    assert not ok and why == reason and entries == []


def test_edge_cases():
    doc = """﻿<a:feed xmlns:a="http://www.w3.org/2005/Atom" xmlns:x="http://example.org/schemas/atom-ext">
      <a:entry>
        <a:id>i1</a:id>
        <a:title type="html"><![CDATA[First <b>bold</b>]]></a:title>
        <a:title>Second</a:title>
        <a:summary>pre<i>in</i>post</a:summary>
        <a:author><a:name>  Ada </a:name></a:author>
        <x:primary_category/>
        <other:entry xmlns:other="http://example.org/other"/>
      </a:entry>
      <entry><id>no namespace</id></entry>
      <a:entry><a:entry><a:id>nested</a:id></a:entry></a:entry>
    </a:feed>"""
    ok, _, entries = parse_feed(doc.encode("utf-8"))
    assert ok
    assert len(entries) == 2
    first = entries[0]
    assert first["title"] == "First <b>bold</b>"
    assert first["summary"] == "pre"
    assert first["authors"] == ["  Ada "]
    assert first["primary_category"] == ""
    assert entries[1]["id"] == ""


def test_empty_feed_parses_with_no_entries():
    ok, reason, entries = parse_feed(b"<feed xmlns='http://www.w3.org/2005/Atom'><title>t</title></feed>")
    assert ok and reason is None and entries == []


def test_entries_are_handed_out_one_after_the_other():
    entry = "<entry><id>%d</id><title>a<b>c</b>d</title><title>e</title></entry>"
    feed = "<feed xmlns='http://www.w3.org/2005/Atom'>" + "".join(entry % i for i in range(20_000)) + "</feed>"
    reader = atom._Reader()
    most = 0
    for at, found in enumerate(reader.read(feed)):
        assert (found["id"], found["title"]) == (str(at), "a")
        most = max(most, len(reader.done))
    assert at == 19_999 and most < 2000


def test_parse_documents_flat_rows(spark):
    schema = StructType([StructField("path", StringType()), StructField("content", BinaryType())])
    docs = spark.createDataFrame(
        [
            ("a.xml", bytearray(GOLDEN.encode("utf-8"))),
            ("b.xml", bytearray(b"")),
            ("c.xml", bytearray(GOLDEN.encode("utf-8")[:100])),
        ],
        schema,
    )
    parsed = parse_documents(docs, "content", ["path"])
    outcomes = {r.path: (r.ok, r.reason, r.n_entries) for r in document_outcomes(parsed, ["path"]).collect()}
    assert outcomes == {"a.xml": (True, None, 2), "b.xml": (False, "empty", 0), "c.xml": (False, "malformed", 0)}
    rows = entry_rows(parsed, ["path"]).orderBy("entry_pos").collect()
    assert [r.entry_pos for r in rows] == [0, 1]
    first = rows[0].asDict(recursive=True)
    for key, value in FIRST.items():
        assert first[key] == value, key


def test_flow_check_parses_once_and_counts_every_date(spark, sf_mid, tmp_path):
    from scholarlake.operators.records import valid_records
    from scholarlake.plans import parsing
    from scholarlake.sources.tables import read_table

    files = read_table(spark, sf_mid, "staged_files")
    report = parsing.flow_completion(files, str(tmp_path))
    assert "MapInArrow" not in report._jdf.queryExecution().executedPlan().toString()  # parsed when stored

    outcomes = document_outcomes(parsing.parse_staged(files, []), ["run_date"]).collect()
    records = parsing.parsed_records(files)
    valid = {r.id for r in valid_records(records).select("id").collect()}
    ids = [(r.run_date, r.id) for r in records.select("run_date", "id").collect()]
    want = set()
    for day in {r.run_date for r in outcomes}:
        staged = [r.ok for r in outcomes if r.run_date == day]
        own = {i for d, i in ids if d == day and i}
        lost, records_of_day = len(own - valid), sum(d == day for d, _ in ids)
        counts = (len(staged), sum(staged), len(staged) - sum(staged), records_of_day, len(own & valid), lost)
        want.add((day, *counts, all(staged) and not lost))
    assert set(map(tuple, report.collect())) == want
