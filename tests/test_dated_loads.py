"""Harvest dates taken out of the six tables again."""

import datetime as dt

import pytest

from scholarlake.operators.records import keep_first_per_id, latest_run_first, valid_records
from scholarlake.plans import dated_loads
from scholarlake.plans.normalize import as_records, build_tables, loaded_tables

RECORD = (
    "id string, title string, summary string, published string, updated string, doi string, primary_category string,"
    "journal_ref string, comment string, authors array<string>, categories array<string>,"
    "authorships array<struct<name: string, affiliation: string>>, run_date date"
)
DAYS = [dt.date(2024, 3, day) for day in (1, 2, 3)]


def record(paper, day, team, code, updated="2024-02-01T00:00:00Z"):
    return (paper, f"{paper} of {day}", "", "", updated, "", code, "", "", [n for n, _ in team], [code], team, DAYS[day])


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def expected(records):
    valid = valid_records(as_records(records))
    built = build_tables(valid, keep_first_per_id(valid, latest_run_first(valid)))
    return {name: rows(table) for name, table in built.items()}


def loaded(spark, root, back=0):
    return {name: rows(table) for name, table in loaded_tables(spark, root, back).items()}


def test_withdrawn_and_loaded_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    records = spark.createDataFrame([
        record("a", 0, [("Ann", "Old")], "x"),
        record("a", 1, [("Ann", "New"), ("Bob", None)], "y", "2024-02-02T00:00:00Z"),
        record("b", 1, [("Cy", "Far")], "z"),
        record("c", 1, [("Ann", None)], "x"),
        record("c", 2, [("Ann", "")], "x", ""),
        record("", 1, [("Nobody", None)], "none"),
        record("d", 2, [("Dee", None)], "x"),
    ], RECORD).checkpoint()
    dated_loads.replace_dates(records, root, DAYS)
    everything = expected(records)
    assert loaded(spark, root) == everything

    with monkeypatch.context() as patch:  # a withdrawal that fails before its last table is not seen
        patch.setitem(dated_loads.PAPER_TABLES, "paper_submission", lambda kept: kept.select("no_such_column"))
        with pytest.raises(Exception, match="no_such_column"):
            dated_loads.withdraw_date(spark, root, DAYS[2])
    assert loaded(spark, root) == everything

    effects = {tuple(r)[:3] + (r.source_run_date,) for r in dated_loads.withdraw_date(spark, root, DAYS[1]).collect()}
    assert effects == {
        ("a", "restored", "a of 0", DAYS[0]),
        ("b", "removed", None, None),
        ("c", "kept", "c of 2", DAYS[2]),
    }
    without = expected(records.where("run_date != '2024-03-02'"))
    assert loaded(spark, root) == without
    assert loaded(spark, root, back=1) == everything

    assert dated_loads.withdraw_date(spark, root, DAYS[1]).count() == 0
    assert loaded(spark, root) == without
    dated_loads.replace_dates(records, root, [DAYS[1]])
    assert loaded(spark, root) == everything


def test_the_fullest_date_is_chosen(spark):
    def chosen(*days):
        return dated_loads.fullest_date(spark.createDataFrame([(DAYS[day],) for day in days], "run_date date"))

    assert [chosen(0, 0, 1, 2, 2, 2), chosen(0, 1, 2), chosen(2, 2)] == [DAYS[0], DAYS[1], DAYS[2]]
