"""Pipeline stage metrics: health, latency quantiles, repeats, lateness and alerts.

Stage events are rows ``(stage, ts, is_error, duration_s, payload)``. Stage
names are compared after trimming and lower-casing; days are UTC dates. The
payload is JSON text whose ``jobRunState`` field holds the run state; it is read
through ``strict_json``, which accepts only a complete, valid document, so a
truncated payload never yields a state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import strict_json
from scholarlake.functions.time import utc_date
from scholarlake.operators.ranking import global_positions

# Relative rank error of percentile_approx is 1 / accuracy: 1e-4 here, far
# inside the 1% the latency report needs, at a few hundred KiB per group.
QUANTILE_ACCURACY = 10_000
POSITIONS_PER_BLOCK = 100_000


def stage_name(stage: Column) -> Column:
    return F.lower(F.regexp_replace(stage, r"^\s+|\s+$", ""))


def run_state(payload: Column) -> Column:
    """The jobRunState of a payload that is one valid JSON object, else null."""
    return F.try_variant_get(strict_json(payload), "$.jobRunState", "string")


def stage_health(events: DataFrame) -> DataFrame:
    """Per (stage, day): invocations, errors, total and mean duration, latest run state."""
    df = events.select(
        stage_name(F.col("stage")).alias("stage"),
        utc_date(F.col("ts")).alias("day"),
        "ts",
        "is_error",
        "duration_s",
        "payload",
    )
    return df.groupBy("stage", "day").agg(
        F.count(F.lit(1)).alias("invocations"),
        F.count_if(F.col("is_error")).alias("errors"),
        F.sum("duration_s").alias("total_duration_s"),
        F.avg(F.col("duration_s").cast("double")).alias("mean_duration_s"),
        run_state(F.max_by(F.col("payload"), F.struct(F.col("ts"), F.col("payload")))).alias(
            "latest_state"
        ),
    )


def stage_duration_quantiles(events: DataFrame) -> DataFrame:
    """Per (stage, day): n durations and their approximate 50th, 95th and 99th percentiles."""
    df = events.where(F.col("duration_s").isNotNull()).select(
        stage_name(F.col("stage")).alias("stage"),
        utc_date(F.col("ts")).alias("day"),
        F.col("duration_s").cast("double").alias("d"),
    )
    q = F.percentile_approx("d", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return df.groupBy("stage", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "stage",
        "day",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def stage_event_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct event (all five columns, nulls equal) with its number of copies."""
    cols = ["stage", "ts", "is_error", "duration_s", "payload"]
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_event_report(events: DataFrame, order: list[str], lateness_s: int = 600) -> DataFrame:
    """Events older than the newest earlier event by more than ``lateness_s`` seconds.

    ``order`` gives arrival order (a total order). Positions come from a
    distributed global ordering. The running maximum is taken in blocks of
    ``POSITIONS_PER_BLOCK`` positions and seeded with the maximum of all earlier
    blocks, a table of one row per block.
    """
    positioned = global_positions(events, order, "arrival_pos")
    ranged = positioned.withColumn("_pid", F.floor(F.col("arrival_pos") / POSITIONS_PER_BLOCK))
    part_max = ranged.groupBy("_pid").agg(F.max("ts").alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seeds = part_max.select("_pid", F.max("_pmax").over(earlier).alias("_seed"))
    inside = Window.partitionBy("_pid").orderBy("arrival_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_max = ranged.withColumn("_local", F.max("ts").over(inside)).join(seeds, "_pid")
    max_seen = F.greatest(F.col("_local"), F.col("_seed"))
    out = with_max.select("arrival_pos", "stage", "ts", max_seen.alias("max_seen"))
    lag = (F.unix_micros("max_seen") - F.unix_micros("ts")) / F.lit(1e6)
    return out.where(lag > lateness_s).select(
        "arrival_pos", "stage", "ts", "max_seen", lag.cast("double").alias("lag_s")
    )


def failure_alerts(manifests: DataFrame, events: DataFrame) -> DataFrame:
    """FAILED run manifests and events whose payload's jobRunState is exactly 'FAILED'."""
    runs = manifests.where(F.col("status") == "FAILED").select(
        F.lit("manifest").alias("kind"),
        F.lit("harvest").alias("stage"),
        F.col("run_id").cast("string").alias("source_id"),
        F.col("timestamp_utc").alias("ts"),
    )
    jobs = events.where(run_state(F.col("payload")) == "FAILED").select(
        F.lit("job").alias("kind"),
        stage_name(F.col("stage")).alias("stage"),
        F.lit(None).cast("string").alias("source_id"),
        F.col("ts"),
    )
    return runs.unionByName(jobs)
