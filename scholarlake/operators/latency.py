"""Stage latency from stored summaries.

Each (stage, day) keeps one small quantile sketch of its durations. Sketches merge, so the
percentiles of any period come from the sketches of its days and never from the events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.time import utc_date
from scholarlake.operators.events import stage_name

# Larger sketches are more exact: with 2,000 the rank of a percentile is off by about 0.2 % of
# the durations, at some tens of kilobytes for a day. Up to 2,000 durations are kept exactly.
SKETCH_SIZE = 2000
PAST_DAYS = 28


def duration_sketches(events: DataFrame) -> DataFrame:
    """(stage, day, sketch) of all events that tell a duration."""
    return (
        events.where(F.col("duration_s").isNotNull())
        .groupBy(stage_name(F.col("stage")).alias("stage"), utc_date(F.col("ts")).alias("day"))
        .agg(F.kll_sketch_agg_double(F.col("duration_s").cast("double"), SKETCH_SIZE).alias("sketch"))
    )


def period_durations(sketches: DataFrame, *period: str | Column) -> DataFrame:
    """One sketch for each stage and period, such as ``F.trunc("day", "month").alias("month")``."""
    return sketches.groupBy("stage", *period).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def percentile(rank: float, sketch: str = "sketch") -> Column:
    """One of the durations in a sketch, at about this share of them in ascending order."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def stage_slowdown(sketches: DataFrame, past_days: int = PAST_DAYS) -> DataFrame:
    """Each stage's 95th percentile of a day against that of the ``past_days`` days before it.

    Returns (stage, day, n, p95, past_n, past_p95, slow). Every sketch is sent to the days that
    follow it, which multiplies the sketches, not the events.
    """
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", past_days))).alias("day")
    past = period_durations(sketches.select("stage", following, "sketch"), "day")
    past = past.select(
        "stage", "day", F.kll_sketch_get_n_double("sketch").alias("past_n"), percentile(0.95).alias("past_p95")
    )
    own = sketches.select("stage", "day", F.kll_sketch_get_n_double("sketch").alias("n"), percentile(0.95).alias("p95"))
    return own.join(past, ["stage", "day"], "left").select(
        "stage",
        "day",
        "n",
        "p95",
        F.coalesce("past_n", F.lit(0)).alias("past_n"),
        "past_p95",
        F.coalesce(F.col("p95") > F.col("past_p95"), F.lit(False)).alias("slow"),
    )
