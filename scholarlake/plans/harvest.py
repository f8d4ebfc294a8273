"""Jobs over fetched feed pages and the harvest log.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
stage or publish data write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import runs
from scholarlake.operators.parse import document_outcomes, entry_rows, parse_documents
from scholarlake.session import new_work_dir
from scholarlake.sources import runs_io
from scholarlake.sources.jsonl import write_records_jsonl
from scholarlake.sources.tables import read_table, store

PAGE_RECORD_COLUMNS = [
    "run_id",
    "start_index",
    "entry_pos",
    "run_date",
    "id",
    "title",
    "summary",
    "published",
    "updated",
    "doi",
    "primary_category",
    "journal_ref",
    "comment",
    "authors",
    "affiliations",
    "categories",
    "authorships",
]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvest_log")


def page_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.page_classify(_pages(spark, data_dir)).select(
        "run_id", "start_index", "run_date", "http_status", "attempts", "n_entries", "outcome", "is_last"
    )


def harvest_run(pages: DataFrame, root: str) -> DataFrame:
    """Stage pages, log outcomes, store manifests, publish SUCCESS runs and keep backups.

    Manifests are computed from the chunk log as written and stored before any
    snapshot is published; publication reads the stored manifests, so a run
    whose manifest is missing or unreadable is never published.
    """
    log = runs_io.raw_page_sink(pages, root)
    manifests = runs.run_manifest(log)
    runs_io.write_manifests(manifests, f"{root}/manifests")
    stored = runs_io.read_manifests(pages.sparkSession, f"{root}/manifests")
    trusted = stored.where("successful")
    staged = runs_io.read_staged_pages(pages.sparkSession, root)
    staged = staged.withColumn("http_status", F.lit(200)).withColumn("attempts", F.lit(1))
    runs_io.publish_snapshot(runs.snapshot_promote(staged, trusted), f"{root}/latest")
    runs_io.publish_snapshot(runs.snapshot_backup(staged, trusted), f"{root}/backup")
    latest = runs.published_runs(trusted).select("run_id", F.lit(True).alias("published"))
    return stored.join(latest, "run_id", "left").select(
        "run_id",
        "run_date",
        "expected_chunks",
        "successful_chunks",
        "failed_chunks",
        "status",
        "chunks",
        "failed_indexes",
        F.coalesce("published", F.lit(False)).alias("published"),
    )


def harvest_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest_run(_pages(spark, data_dir), new_work_dir(spark, "harvest_run"))


def raw_page_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_io.raw_page_sink(_pages(spark, data_dir), new_work_dir(spark, "raw_page_sink"))


def _page_manifests(pages: DataFrame) -> DataFrame:
    return runs.run_manifest(runs.chunk_log(runs.page_classify(pages)))


def snapshot_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the manifests, then publish the pages of the runs that they call successful."""
    pages, root = _pages(spark, data_dir), new_work_dir(spark, "snapshot_promote")
    runs_io.write_manifests(_page_manifests(pages), f"{root}/manifests")
    trusted = runs_io.read_manifests(spark, f"{root}/manifests").where("successful")
    runs_io.publish_snapshot(runs.snapshot_promote(pages, trusted), f"{root}/latest")
    return runs_io.read_snapshot(spark, f"{root}/latest")


def snapshot_backup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return runs.snapshot_backup(pages, _page_manifests(pages))


def stale_chunk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return runs.stale_chunk_report(pages, _page_manifests(pages))


def resume_harvest(pages: DataFrame, root: str) -> DataFrame:
    """Store the merged pages of every resumed run, their manifests and what they publish.

    ``root`` gets ``merged``, ``manifests`` (one row per merged run) and ``published`` (the
    pages of complete runs, written after the manifests). Returns the merged pages.
    """
    merged = store(runs.harvest_resume(pages, _page_manifests(pages)), f"{root}/merged")
    manifests = merged.groupBy("run_id", "run_date", "complete").agg(
        F.count(F.lit(1)).alias("successful_chunks"),
        F.min(F.when(F.col("source_run_id") == F.col("run_id"), F.col("start_index"))).alias("resumed_from"),
    )
    status = F.when(F.col("complete"), "SUCCESS").otherwise("FAILED").alias("status")
    stored = store(manifests.select("*", status), f"{root}/manifests")
    complete = stored.where("status = 'SUCCESS'").select("run_id")
    store(merged.join(complete, "run_id", "left_semi"), f"{root}/published")
    return merged


def harvest_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_harvest(_pages(spark, data_dir), new_work_dir(spark, "harvest_resume"))


def published_page_records(pages: DataFrame) -> DataFrame:
    """Flat parse output of the published pages of every date."""
    published = runs.snapshot_promote(pages, _page_manifests(pages))
    return parse_documents(published, "body", ["run_id", "start_index", "run_date"])


def parse_feed_pages(pages: DataFrame, root: str) -> DataFrame:
    """Parse the published pages once and store the results under ``root``; returns the records.

    ``records`` holds JSON Lines per date and page, ``quarantine`` unreadable pages with
    the reason.
    """
    keys = ["run_id", "start_index", "run_date"]
    parsed = store(published_page_records(pages), f"{root}/parsed")
    document_outcomes(parsed, keys).where("not ok").write.mode("overwrite").parquet(f"{root}/quarantine")
    records = entry_rows(parsed, keys).select(*PAGE_RECORD_COLUMNS)
    write_records_jsonl(records, f"{root}/records", "start_index")
    return records


def parse_feed_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_pages(_pages(spark, data_dir), new_work_dir(spark, "parse_feed_pages"))


def run_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_manifest(_log(spark, data_dir))


def resume_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.resume_offsets(_log(spark, data_dir))


def missing_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.missing_chunks(_log(spark, data_dir))


def harvest_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return runs.harvest_daily_summary(runs.run_manifest(log), runs.missing_chunks(log))


def etl_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "record_lines")
    gated = runs.etl_gate(lines, runs.run_manifest(_log(spark, data_dir)))
    return gated.select("path", "line_no", "run_date", "line")


# SQL over the raw tables (DuckDB dialect) stating what the jobs above return;
# the tests run each one and compare it with the job's result.

# One row per logged (run, offset): good when any row is ok, with the latest ts.
OFFSET_OUTCOMES_SQL = """
offsets AS (
  SELECT run_id, start_index, max(run_date) AS run_date, bool_or(ok) AS good, max(ts) AS ts
  FROM harvest_log GROUP BY run_id, start_index
)"""

RUN_MANIFEST_SQL = "WITH " + OFFSET_OUTCOMES_SQL + """
SELECT run_id, max(run_date) AS run_date, max(ts) AS timestamp_utc,
  count(*) AS expected_chunks,
  count(*) FILTER (WHERE good) AS successful_chunks,
  count(*) FILTER (WHERE NOT good) AS failed_chunks,
  CASE WHEN count(*) FILTER (WHERE NOT good) = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
  coalesce(list('chunk_' || start_index || '.xml' ORDER BY start_index) FILTER (WHERE good),
           []::VARCHAR[]) AS chunks,
  coalesce(list(start_index ORDER BY start_index) FILTER (WHERE NOT good), []::BIGINT[]) AS failed_indexes
FROM offsets GROUP BY run_id"""

RESUME_OFFSETS_SQL = "WITH " + OFFSET_OUTCOMES_SQL + """
SELECT run_id, max(run_date) AS run_date, min(start_index) AS resume_from, count(*) AS n_failed
FROM offsets WHERE NOT good GROUP BY run_id"""

MISSING_CHUNKS_SQL = """
WITH r AS (SELECT run_id, max(run_date) AS run_date, max(start_index) AS top FROM harvest_log GROUP BY run_id),
e AS (SELECT run_id, run_date, unnest(range(0, top + 1, 1000)) AS start_index FROM r)
SELECT run_id, run_date, start_index FROM e
WHERE NOT EXISTS (SELECT 1 FROM harvest_log l WHERE l.run_id = e.run_id AND l.start_index = e.start_index)"""

HARVEST_DAILY_SUMMARY_SQL = "WITH m AS (" + RUN_MANIFEST_SQL + "), g AS (" + MISSING_CHUNKS_SQL + """)
SELECT run_date, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS success_runs,
  sum(expected_chunks) AS chunks_attempted, sum(failed_chunks) AS chunks_failed,
  coalesce((SELECT count(*) FROM g WHERE g.run_date = m.run_date), 0) AS missing,
  count(*) FILTER (WHERE status = 'SUCCESS') > 0 AS publishable,
  arg_max(run_id, (timestamp_utc, run_id)) FILTER (WHERE status = 'SUCCESS') AS latest_success_run
FROM m GROUP BY run_date"""

ETL_GATE_SQL = "WITH m AS (" + RUN_MANIFEST_SQL + """)
SELECT path, line_no, run_date, line FROM record_lines
WHERE run_date IN (SELECT run_date FROM m WHERE status = 'SUCCESS')"""

# Fetched pages with their entry-tag count and outcome.
PAGE_OUTCOMES_SQL = """
classified AS (
  SELECT *, coalesce(len(regexp_extract_all(body, '<(?:[A-Za-z_][A-Za-z0-9_.\\-]*:)?entry(?:\\s|>|/>)')), 0)::INTEGER AS n_entries,
    CASE WHEN http_status = 200 AND body IS NOT NULL
              AND len(regexp_extract_all(body, '<(?:[A-Za-z_][A-Za-z0-9_.\\-]*:)?entry(?:\\s|>|/>)')) >= 1 THEN 'good'
         WHEN http_status = 200 AND body IS NOT NULL THEN 'end'
         ELSE 'failed' END AS outcome
  FROM feed_pages
),
page_runs AS (
  SELECT run_id, max(run_date) AS run_date,
         count(DISTINCT start_index) FILTER (WHERE outcome = 'good') AS successful_chunks,
         count(DISTINCT start_index) FILTER (WHERE outcome = 'failed') AS failed_chunks
  FROM classified WHERE outcome <> 'end' GROUP BY run_id
),
published AS (
  SELECT run_date, max(run_id) AS run_id FROM page_runs WHERE failed_chunks = 0 GROUP BY run_date
)"""

PAGE_CLASSIFY_SQL = "WITH " + PAGE_OUTCOMES_SQL + """
SELECT run_id, start_index, run_date, http_status, attempts, n_entries, outcome,
       outcome = 'end' OR (outcome = 'good' AND n_entries < 100) AS is_last
FROM classified"""

SNAPSHOT_PROMOTE_SQL = "WITH " + PAGE_OUTCOMES_SQL + """
SELECT DISTINCT c.run_date, c.start_index, c.run_id, c.body
FROM classified c JOIN published p ON c.run_id = p.run_id
WHERE c.outcome = 'good'"""

# The successful run before the published one.
SNAPSHOT_BACKUP_SQL = "WITH " + PAGE_OUTCOMES_SQL + """,
backup AS (
  SELECT r.run_date, max(r.run_id) AS run_id FROM page_runs r JOIN published p USING (run_date)
  WHERE r.failed_chunks = 0 AND r.run_id < p.run_id GROUP BY r.run_date
)
SELECT DISTINCT c.run_date, c.start_index, c.run_id, c.body
FROM classified c JOIN backup b ON c.run_id = b.run_id
WHERE c.outcome = 'good'"""

STALE_CHUNK_REPORT_SQL = "WITH " + PAGE_OUTCOMES_SQL + """,
good AS (SELECT DISTINCT run_date, run_id, start_index FROM classified WHERE outcome = 'good')
SELECT g.run_date, g.run_id, g.start_index FROM good g JOIN published p ON g.run_date = p.run_date
WHERE g.run_id <> p.run_id
  AND g.start_index NOT IN (SELECT start_index FROM good x WHERE x.run_id = p.run_id)"""
