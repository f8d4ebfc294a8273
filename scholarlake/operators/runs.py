"""Harvest runs: page outcomes, chunk logs, run manifests and published snapshots.

A harvest run fetches feed pages at offsets 0, page_size, 2*page_size, ... of
one date. Each page is classified (good, end of feed, failed), good bodies are
staged, every good or failed page logs one chunk outcome, and a run manifest
summarizes the log. Only a run whose manifest says SUCCESS may be published; for
each date the published run is its SUCCESS run with the largest run_id, and the
one before it is kept as a backup.

Per-run and per-date tables here have one row per run or date, so they stay
small next to the pages; joins against them are left to adaptive execution,
which broadcasts them when their measured size is under the broadcast threshold
and shuffles otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_SIZE = 100
CHUNK_STEP = 1000

# An entry start tag: '<entry' or '<prefix:entry', then white space, '>' or '/>'.
ENTRY_TAG = r"<(?:[A-Za-z_][A-Za-z0-9_.\-]*:)?entry(?:\s|>|/>)"

GOOD, END, FAILED = "good", "end", "failed"


def count_entry_tags(body: Column) -> Column:
    return F.coalesce(F.regexp_count(body, F.lit(ENTRY_TAG)), F.lit(0)).cast("int")


def page_classify(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every page row with n_entries, outcome ('good', 'end', 'failed') and is_last."""
    n = count_entry_tags(F.col("body"))
    fetched = (F.col("http_status") == 200) & F.col("body").isNotNull()
    outcome = (
        F.when(fetched & (n >= 1), F.lit(GOOD))
        .when(fetched & (n == 0), F.lit(END))
        .otherwise(F.lit(FAILED))
    )
    return pages.withColumn("n_entries", n).withColumn("outcome", outcome).withColumn(
        "is_last",
        (F.col("outcome") == END) | ((F.col("outcome") == GOOD) & (F.col("n_entries") < page_size)),
    )


def chunk_log(classified: DataFrame) -> DataFrame:
    """(run_id, run_date, start_index, ok): one row per good or failed page; end pages log nothing."""
    return classified.where(F.col("outcome") != END).select(
        "run_id", "run_date", "start_index", (F.col("outcome") == GOOD).alias("ok")
    )


def offset_outcomes(log: DataFrame) -> DataFrame:
    """One row per (run_id, start_index): good if any row is ok; latest ts when present."""
    aggs = [F.max("run_date").alias("run_date"), F.max("ok").alias("good")]
    if "ts" in log.columns:
        aggs.append(F.max("ts").alias("ts"))
    return log.groupBy("run_id", "start_index").agg(*aggs)


def chunk_times(log: DataFrame) -> DataFrame:
    """(run_id, start_index, failed_at, good_at): when each chunk first failed and first was good."""
    return log.groupBy("run_id", "start_index").agg(
        F.min(F.when(~F.col("ok"), F.col("ts"))).alias("failed_at"),
        F.min(F.when(F.col("ok"), F.col("ts"))).alias("good_at"),
    )


def manifest_alerts(chunks: DataFrame) -> DataFrame:
    """One alert per run that failed a chunk, closed when the last of its failed chunks was repaired.

    ``chunks`` comes from ``chunk_times``. A failure at or after a good row of its chunk is none.
    """
    failed = chunks.where("failed_at < good_at or (failed_at is not null and good_at is null)")
    still_open = F.count_if(F.col("good_at").isNull())
    return failed.groupBy("run_id").agg(
        F.min("failed_at").alias("opened_at"),
        F.when(still_open == 0, F.max("good_at")).alias("closed_at"),
        F.count(F.lit(1)).alias("failed_chunks"),
        still_open.alias("open_chunks"),
    )


def _chunk_name(offset: Column) -> Column:
    return F.concat(F.lit("chunk_"), offset.cast("string"), F.lit(".xml"))


def run_manifest(log: DataFrame) -> DataFrame:
    """One manifest row per run_id from a chunk log (run_id, run_date, start_index, ok[, ts]).

    An offset is good when any of its rows is ok (a later success clears an
    earlier failure; repeats count once), failed when attempted and not good.
    Offsets are reduced per (run, offset) first, with map-side combining, so
    the per-run lists hold one value per offset.
    """
    per_offset = offset_outcomes(log)
    has_ts = "ts" in log.columns
    aggs = [
        F.max("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("expected_chunks"),
        F.count_if("good").alias("successful_chunks"),
        F.count_if(~F.col("good")).alias("failed_chunks"),
        F.sort_array(F.collect_list(F.when(F.col("good"), F.col("start_index")))).alias("_good"),
        F.sort_array(F.collect_list(F.when(~F.col("good"), F.col("start_index")))).alias(
            "failed_indexes"
        ),
    ]
    if has_ts:
        aggs.append(F.max("ts").alias("timestamp_utc"))
    runs = per_offset.groupBy("run_id").agg(*aggs)
    if not has_ts:
        runs = runs.withColumn("timestamp_utc", F.lit(None).cast("timestamp"))
    return runs.select(
        "run_id",
        "run_date",
        "timestamp_utc",
        "expected_chunks",
        "successful_chunks",
        "failed_chunks",
        F.when(F.col("failed_chunks") == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.transform("_good", _chunk_name).alias("chunks"),
        F.col("failed_indexes").cast("array<bigint>").alias("failed_indexes"),
    )


def published_runs(manifests: DataFrame, generation: int = 1) -> DataFrame:
    """(run_date, run_id) of each date's SUCCESS run ranked ``generation`` by run_id descending.

    Generation 1 is the published snapshot, generation 2 its backup. A FAILED
    run never takes part, so it cannot displace a published one.
    """
    ranked = manifests.where(F.col("status") == "SUCCESS").withColumn(
        "_gen", F.row_number().over(Window.partitionBy("run_date").orderBy(F.col("run_id").desc()))
    )
    return ranked.where(F.col("_gen") == generation).select("run_date", "run_id")


def harvest_manifests(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Run manifests of fetched pages, with ``published`` for each date's latest SUCCESS run."""
    manifests = run_manifest(chunk_log(page_classify(pages, page_size)))
    latest = published_runs(manifests).select("run_id", F.lit(True).alias("published"))
    return manifests.join(latest, "run_id", "left").select(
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


def good_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Good pages, one row per (run_id, start_index)."""
    return (
        page_classify(pages, page_size)
        .where(F.col("outcome") == GOOD)
        .dropDuplicates(["run_id", "start_index"])
    )


def snapshot_pages(
    pages: DataFrame, manifests: DataFrame, generation: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """(run_date, start_index, run_id, body) of the good pages of each date's chosen run."""
    chosen = published_runs(manifests, generation).select("run_id")
    return good_pages(pages, page_size).join(chosen, "run_id", "left_semi").select(
        "run_date", "start_index", "run_id", "body"
    )


def snapshot_promote(pages: DataFrame, manifests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    return snapshot_pages(pages, manifests, 1, page_size)


def snapshot_backup(pages: DataFrame, manifests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    return snapshot_pages(pages, manifests, 2, page_size)


def stale_chunk_report(pages: DataFrame, manifests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Good pages of other runs of a published date at offsets the published run did not fetch."""
    good = good_pages(pages, page_size).select("run_date", "run_id", "start_index")
    published = published_runs(manifests).withColumnRenamed("run_id", "_published_run")
    candidates = good.join(published, "run_date").where(F.col("run_id") != F.col("_published_run"))
    published_offsets = good.join(
        published.withColumnRenamed("_published_run", "run_id"), ["run_date", "run_id"], "left_semi"
    ).select("run_date", "start_index")
    return candidates.join(published_offsets, ["run_date", "start_index"], "left_anti").select(
        "run_date", "run_id", "start_index"
    )


def resume_offsets(log: DataFrame) -> DataFrame:
    """(run_id, run_date, resume_from, n_failed) for runs with a failed offset."""
    failed = offset_outcomes(log).where(~F.col("good"))
    return failed.groupBy("run_id").agg(
        F.max("run_date").alias("run_date"),
        F.min("start_index").alias("resume_from"),
        F.count(F.lit(1)).alias("n_failed"),
    )


def missing_chunks(log: DataFrame, step: int = CHUNK_STEP) -> DataFrame:
    """(run_id, run_date, start_index): offsets 0, step, ..., highest logged with no row.

    Each run expands its own offset range (one row per expected chunk, a size
    proportional to the run's work), then an anti join against the logged
    offsets keeps the gaps.
    """
    logged = log.select("run_id", "start_index").distinct()
    runs = log.groupBy("run_id").agg(
        F.max("run_date").alias("run_date"), F.max("start_index").alias("_top")
    )
    expected = runs.where(F.col("_top") >= 0).select(
        "run_id",
        "run_date",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_top"), F.lit(step).cast("long"))).alias(
            "start_index"
        ),
    )
    return expected.join(logged, ["run_id", "start_index"], "left_anti").select(
        "run_id", "run_date", "start_index"
    )


def harvest_daily_summary(manifests: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per run_date: runs, successes, chunks attempted and failed, gaps, publishability."""
    ok = F.col("status") == "SUCCESS"
    per_date = manifests.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("success_runs"),
        F.sum("expected_chunks").alias("chunks_attempted"),
        F.sum("failed_chunks").alias("chunks_failed"),
        F.max_by(
            F.when(ok, F.col("run_id")),
            F.when(ok, F.struct(F.col("timestamp_utc"), F.col("run_id"))),
        ).alias("latest_success_run"),
    )
    gaps = missing.groupBy("run_date").agg(F.count(F.lit(1)).alias("missing"))
    return per_date.join(gaps, "run_date", "left").select(
        "run_date",
        "runs",
        "success_runs",
        "chunks_attempted",
        "chunks_failed",
        F.coalesce("missing", F.lit(0)).alias("missing"),
        (F.col("success_runs") > 0).alias("publishable"),
        "latest_success_run",
    )


def etl_gate(rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows whose run_date has at least one SUCCESS manifest; other dates are held back."""
    good_dates = manifests.where(F.col("status") == "SUCCESS").select("run_date").distinct()
    return rows.join(good_dates, "run_date", "left_semi")


def snapshot_overlay(base: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace base rows with the same key; other base rows survive.

    Rows keep their duplicates; ``origin`` says which side a row came from.
    """
    kept = base.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return incoming.withColumn("origin", F.lit("incoming")).unionByName(
        kept.withColumn("origin", F.lit("base"))
    )


def harvest_resume(pages: DataFrame, manifests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Merged page sets of resume runs: the resumed run's early pages plus the resume run's own.

    A run whose smallest offset is above 0 resumes the FAILED run of the same
    date with the largest smaller run_id. The merged set is complete when the
    resume run failed no page and its last page ends the feed.
    """
    classified = page_classify(pages, page_size)
    runs = classified.groupBy("run_id").agg(
        F.max("run_date").alias("run_date"),
        F.min("start_index").alias("_first"),
        F.count_if(F.col("outcome") == FAILED).alias("_failed"),
        F.max_by(F.col("is_last"), F.col("start_index")).alias("_ends"),
    )
    resume = runs.where(F.col("_first") > 0).select(
        F.col("run_id").alias("_r"), "run_date", "_first", (
            (F.col("_failed") == 0) & F.coalesce(F.col("_ends"), F.lit(False))
        ).alias("complete")
    )
    failed_runs = manifests.where(F.col("status") == "FAILED").select(
        F.col("run_id").alias("_b"), "run_date"
    )
    pairs = (
        resume.join(failed_runs, "run_date")
        .where(F.col("_b") < F.col("_r"))
        .groupBy("_r", "run_date", "_first", "complete")
        .agg(F.max("_b").alias("_b"))
    )
    good = classified.where(F.col("outcome") == GOOD).dropDuplicates(["run_id", "start_index"])
    own = good.join(pairs.select(F.col("_r").alias("run_id"), "complete"), "run_id").select(
        "run_id", "start_index", "run_date", F.col("run_id").alias("source_run_id"), "body", "complete"
    )
    earlier = (
        good.join(pairs.select(F.col("_b").alias("run_id"), "_r", "_first", "complete"), "run_id")
        .where(F.col("start_index") < F.col("_first"))
        .select(
            F.col("_r").alias("run_id"),
            "start_index",
            "run_date",
            F.col("run_id").alias("source_run_id"),
            "body",
            "complete",
        )
    )
    return own.unionByName(earlier)
