"""One table per day and stage for the monitoring dashboard.

Stage metrics come from the event stream; the work done comes from the harvest log, the
staged files and the loaded records. Each source is reduced to a row per day first, so
only small tables meet.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators.events import stage_health
from scholarlake.operators.parse import document_outcomes
from scholarlake.operators.records import is_valid_record
from scholarlake.operators.runs import run_manifest
from scholarlake.plans.parsing import parse_staged
from scholarlake.sources.tables import read_table

COUNTS = ["done", "failed", "empty", "failed_runs"]


def _per_day(rows: DataFrame, stage: str, **counts) -> DataFrame:
    """`rows` by run_date: the given counts, 0 for the others."""
    days = rows.groupBy("run_date")
    found = days.agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in counts.items()])
    return found.select(
        F.col("run_date").alias("day"),
        F.lit(stage).alias("stage"),
        *[(F.col(c) if c in counts else F.lit(0)).cast("long").alias(c) for c in COUNTS],
    )


def stage_work(log: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """(day, stage, done, failed, empty, failed_runs) of harvest, parse and normalize."""
    parts = [
        _per_day(
            run_manifest(log),
            "harvest",
            done=F.sum("successful_chunks"),
            failed=F.sum("failed_chunks"),
            failed_runs=F.count_if(F.col("status") == "FAILED"),
        ),
        _per_day(log, "harvest"),  # days on which only later-dated runs logged
        _per_day(
            document_outcomes(parse_staged(files, fields=[]), ["path", "run_date"]),
            "parse",
            done=F.count_if("ok"),
            failed=F.count_if(~F.col("ok")),
            empty=F.count_if(F.col("ok") & (F.col("n_entries") == 0)),
        ),
        _per_day(
            records.select("run_date", "id", is_valid_record().alias("valid")),
            "normalize",
            done=F.count_distinct(F.when(F.col("valid"), F.col("id"))),
            failed=F.count_if(~F.col("valid")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("day", "stage").agg(
        *[F.sum(c).alias(c) for c in COUNTS]
    )


def monitoring_dashboard(health: DataFrame, work: DataFrame) -> DataFrame:
    """Stage metrics beside the work done; counts are 0 where a source has nothing that day."""
    no_events = F.col("invocations").isNull()
    return health.join(work, ["day", "stage"], "full").select(
        "day",
        "stage",
        F.coalesce("invocations", F.lit(0)).alias("invocations"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
        F.when(no_events, F.lit(0)).otherwise(F.col("total_duration_s")).cast("decimal(22,2)").alias("total_duration_s"),
        "latest_state",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
    )


def monitoring_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log, files, records, events = (
        read_table(spark, data_dir, name)
        for name in ("harvest_log", "staged_files", "feed_records", "stage_events")
    )
    return monitoring_dashboard(stage_health(events), stage_work(log, files, records))
