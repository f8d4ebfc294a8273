"""Results that must not depend on the number of partitions, and outputs that jobs store."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import events, quality
from scholarlake.plans import events as ev
from scholarlake.plans import harvest as hv
from scholarlake.plans import parsing as ps
from scholarlake.plans import records as rc
from scholarlake.session import checkpoint_root
from scholarlake.sources.tables import read_table


@pytest.fixture(params=["no coalescing", "small partitions"])
def many_partitions(spark, request):
    name, value = {
        "no coalescing": ("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        "small partitions": ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
    }[request.param]
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    yield
    spark.conf.set(name, before)


def test_late_events_in_many_blocks(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(events, "POSITIONS_PER_BLOCK", 7)
    minutes = [(i * 37) % 61 for i in range(200)]
    frame = spark.createDataFrame([(i, "parse", m) for i, m in enumerate(minutes)], "n int, stage string, m int")
    frame = frame.withColumn("ts", F.timestamp_seconds(F.col("m") * 60))
    got = {r.arrival_pos for r in events.late_event_report(frame, ["n"]).collect()}
    assert got == {i for i in range(1, 200) if max(minutes[:i]) - minutes[i] > 10}


def test_text_after_a_json_object_is_not_accepted(spark):
    good = '{"jobRunState": "FAILED"}'
    payloads = [good, good + " trailing", good + good, good + ",", good + "]", good[:-1], "", None, f" {good}\n"]
    frame = spark.createDataFrame(list(enumerate(payloads)), "n int, payload string")
    got = frame.select("n", events.run_state(F.col("payload")).alias("state")).collect()
    assert {r.n for r in got if r.state == "FAILED"} == {0, 8}

    lines = frame.select(F.lit("p").alias("path"), F.col("n").alias("line_no"), F.col("payload").alias("line"))
    unparsable = {r.line_no for r in quality.schema_validate(lines).collect() if r.violations == ["unparsable"]}
    assert unparsable == {1, 2, 3, 4, 5, 6, 7}
    assert {r.line_no for r in quality.jsonl_scan(lines).collect() if r.malformed} == unparsable
    assert {r.line_no for r in quality.checked_lines(lines).collect() if r.violations} == set(range(9))


def stored(spark, job, part):
    """The newest output called `part` of one job."""
    found = glob.glob(f"{checkpoint_root(spark)}/scholarlake/{job}/*/{part}")
    return max(found, key=os.path.getmtime)


def test_parse_job_stores_records_quarantine_and_summary(spark, sf_small):
    records = ps.parse_staged_files_job(spark, sf_small)
    outcomes = {r.path: r for r in ps.parse_quarantine_job(spark, sf_small).collect()}
    bad = {p: r.reason for p, r in outcomes.items() if not r.ok}
    quarantine = spark.read.parquet(stored(spark, "parse_staged", "quarantine"))
    assert {r.path: r.reason for r in quarantine.collect()} == bad
    again = spark.read.parquet(stored(spark, "parse_quarantine", "quarantine"))
    assert {r.path: r.reason for r in again.collect()} == bad
    assert spark.read.json(stored(spark, "parse_staged", "records")).count() == records.count()
    summary = spark.read.parquet(stored(spark, "parse_staged", "summary")).agg(F.sum("found"), F.sum("fail")).first()
    assert tuple(summary) == (len(outcomes), len(bad))


def test_other_jobs_store_what_they_return(spark, sf_small):
    published = hv.snapshot_promote_job(spark, sf_small)
    assert os.listdir(stored(spark, "snapshot_promote", "manifests"))
    parsed = hv.parse_feed_pages_job(spark, sf_small)
    assert spark.read.json(stored(spark, "parse_feed_pages", "records")).count() == parsed.count()
    pages = {(r.run_id, r.start_index) for r in published.select("run_id", "start_index").collect()}
    assert {(r.run_id, r.start_index) for r in parsed.select("run_id", "start_index").collect()} <= pages
    ev.schema_validate_job(spark, sf_small)
    rejected = spark.read.parquet(stored(spark, "schema_validate", "rejected"))
    lines = read_table(spark, sf_small, "record_lines")
    assert rejected.count() == quality.schema_validate(lines).where("not ok").count() > 0


def test_each_record_line_is_parsed_once(spark, sf_small):
    """The report and the rejected lines are read from the stored checks."""
    report = ev.schema_validate_job(spark, sf_small)
    assert report.inputFiles() and all("/checked/" in path for path in report.inputFiles())


def test_bridge_with_a_missing_parent_fails(spark, tmp_path):
    bridge = spark.createDataFrame([(1, 5), (2, 6)], "paper_id int, category_id int")
    parent = spark.createDataFrame([(5,)], "category_id int")
    with pytest.raises(ValueError, match="category_id"):
        rc.stored_bridge(bridge, parent, "category_id", f"{tmp_path}/bridge")
    assert rc.stored_bridge(bridge.where("paper_id = 1"), parent, "category_id", f"{tmp_path}/bridge").count() == 1
