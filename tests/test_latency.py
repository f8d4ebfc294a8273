"""Latency percentiles from stored summaries, compared with the sorted durations."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scholarlake.operators.latency import duration_sketches, percentile, period_durations, stage_slowdown
from scholarlake.plans.events import stage_slowdown_job
from scholarlake.sources.tables import read_table


def durations(events):
    """(stage, day) -> durations."""
    found = defaultdict(list)
    for r in events.where("duration_s is not null").collect():
        found[r.stage.strip().lower(), r.ts.date()].append(float(r.duration_s))
    return found


def check_percentile(value, values, rank=0.95):
    values = sorted(values)
    low, high = bisect_left(values, value) + 1, bisect_right(values, value)
    allowed = max(1, 0.01 * len(values))
    assert low <= high, "not one of the durations"
    assert low - allowed <= rank * len(values) <= high + allowed


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_days_against_the_four_weeks_before(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    own = durations(read_table(spark, data_dir, "stage_events"))
    rows = stage_slowdown_job(spark, data_dir).collect()
    assert {(r.stage, r.day) for r in rows} == set(own) and len(rows) == len(own)
    for r in rows:
        check_percentile(r.p95, own[r.stage, r.day])
        past = sum((own.get((r.stage, r.day - dt.timedelta(n)), []) for n in range(1, 29)), [])
        assert (r.n, r.past_n) == (len(own[r.stage, r.day]), len(past))
        if past:
            check_percentile(r.past_p95, past)
            assert r.slow == (r.p95 > r.past_p95)
        else:
            assert r.past_p95 is None and not r.slow


def test_large_days_and_other_periods(spark):
    """More durations than a sketch keeps, merged over two months."""
    events = spark.range(60_000).select(
        F.lit(" Parse ").alias("stage"),
        F.timestamp_seconds(F.lit(1706745600) + F.col("id") % 59 * 86400).alias("ts"),  # from 2024-02-01
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100).cast("decimal(12,2)").alias("duration_s"),
    )
    sketches = duration_sketches(events)
    months = period_durations(sketches, F.trunc("day", "month").alias("month"))
    found = {r.month.month: r.p50 for r in months.select("month", percentile(0.5).alias("p50")).collect()}
    own = durations(events)
    for month in (2, 3):
        check_percentile(found[month], sum((v for (_, day), v in own.items() if day.month == month), []), 0.5)
    assert stage_slowdown(sketches.where("false")).count() == 0
