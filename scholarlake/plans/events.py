"""Jobs over stage events and raw record lines.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import events, latency, quality, runs
from scholarlake.plans.normalize import write_normalized
from scholarlake.session import new_work_dir
from scholarlake.sources.tables import read_in_arrival_order, read_table, store


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_events")


def stage_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_health(_events(spark, data_dir))


def stage_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_duration_quantiles(_events(spark, data_dir))


def stage_slowdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores one summary per stage and day, then compares days by these summaries alone."""
    sketches = latency.duration_sketches(_events(spark, data_dir))
    return latency.stage_slowdown(store(sketches, f"{new_work_dir(spark, 'stage_slowdown')}/sketches"))


def stage_event_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_event_dedup(_events(spark, data_dir))


def late_event_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = read_in_arrival_order(spark, data_dir, "stage_events")
    return events.late_event_report(arrivals, ["_file", "_row"])


def failure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    manifests = runs.run_manifest(read_table(spark, data_dir, "harvest_log"))
    return events.failure_alerts(manifests, _events(spark, data_dir))


def jsonl_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.jsonl_scan(read_table(spark, data_dir, "record_lines"))


def schema_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every line once; rejected lines are stored with their violations."""
    root = new_work_dir(spark, "schema_validate")
    checked = store(quality.checked_lines(read_table(spark, data_dir, "record_lines")), f"{root}/checked")
    store(checked.where("size(violations) > 0"), f"{root}/rejected")
    return quality.validation_report(checked)


def reprocess_rejected(lines: DataFrame, root: str) -> DataFrame:
    """Repair rejected lines and load them with the accepted ones; returns the rejected lines.

    ``root/tables`` gets the six tables and ``root/quarantine`` the lines still in
    violation. The tables keep one record per id and are replaced as a whole, so a rerun
    loads nothing twice.
    """
    checked = store(quality.repaired_lines(lines), f"{root}/checked")
    write_normalized(checked.where("size(violations) = 0"), f"{root}/tables")
    kept = ["path", "run_date", "line_no", "line", "violations"]
    store(checked.where("size(violations) > 0").select(*kept), f"{root}/quarantine")
    repaired = (F.size("violations") == 0).alias("repaired")
    return checked.where("rejected").select(
        "path", "line_no", repaired, "violations", "id", "authors", "categories"
    )


def reprocess_rejected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "record_lines")
    return reprocess_rejected(lines, new_work_dir(spark, "reprocess_rejected"))


# SQL over the raw tables (DuckDB dialect) stating what the jobs above return;
# the tests run each one and compare it with the job's result.

STAGE_HEALTH_SQL = """
WITH e AS (SELECT lower(regexp_replace(stage, '^\\s+|\\s+$', '', 'g')) AS stage,
                  CAST(ts AS DATE) AS day, ts, is_error, duration_s, payload FROM stage_events)
SELECT stage, day, count(*) AS invocations, count(*) FILTER (WHERE is_error) AS errors,
  sum(duration_s) AS total_duration_s, avg(CAST(duration_s AS DOUBLE)) AS mean_duration_s,
  CASE WHEN json_valid(latest) THEN json_extract_string(latest, '$.jobRunState') END AS latest_state
FROM (SELECT *, (list(payload ORDER BY ts DESC, payload DESC NULLS LAST)
                 OVER (PARTITION BY stage, day))[1] AS latest FROM e)
GROUP BY stage, day, latest"""

STAGE_EVENT_DEDUP_SQL = """
SELECT stage, ts, is_error, duration_s, payload, count(*) AS copies FROM stage_events GROUP BY ALL"""

FAILURE_ALERTS_SQL = """
WITH chunks AS (SELECT run_id, start_index, bool_or(ok) AS good, max(ts) AS ts FROM harvest_log GROUP BY ALL)
SELECT 'manifest' AS kind, 'harvest' AS stage, run_id::VARCHAR AS source_id, max(ts) AS ts
FROM chunks GROUP BY run_id HAVING NOT bool_and(good)
UNION ALL
SELECT 'job', lower(trim(stage)), NULL, ts FROM stage_events
WHERE CASE WHEN json_valid(payload) THEN payload ->> '$.jobRunState' = 'FAILED' END"""
