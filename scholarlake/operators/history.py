"""Every state a paper had, with its period of validity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.operators.records import keep_first_per_id, newest_first, valid_records
from scholarlake.operators.tables import paper_table

STATE = [
    "abstract",
    "comment",
    "doi",
    "journal_publication_date",
    "journal_ref",
    "primary_category",
    "title",
    "updated_date",
]  # ascending, as `changed` lists them


def paper_history(records: DataFrame) -> DataFrame:
    """(paper_id, valid_from, valid_to, state columns, changed): one row per period.

    The state on a date is that of the newest valid record harvested on it. A date that
    brings the state already held opens no period, so periods of one paper always differ
    from the one before. ``valid_to`` is null for the current state; ``changed`` names the
    columns that differ from the previous period.
    """
    valid = valid_records(records)
    daily = paper_table(
        keep_first_per_id(valid, newest_first(valid), ["id", "run_date"]),
        (F.col("run_date").alias("valid_from"),),
    )
    in_time = Window.partitionBy("paper_id").orderBy("valid_from")
    before = F.lag(F.struct(*STATE)).over(in_time)
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in STATE]
    periods = (
        daily.withColumn("before", before)
        .withColumn("changed", F.array_compact(F.array(*differing)))
        .where(F.col("before").isNull() | (F.size("changed") > 0))
    )
    return periods.select(
        "paper_id",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "title",
        "abstract",
        "journal_publication_date",
        "updated_date",
        "journal_ref",
        "comment",
        "doi",
        "primary_category",
        F.when(F.col("before").isNull(), F.array().cast("array<string>"))
        .otherwise(F.col("changed"))
        .alias("changed"),
    )


def papers_as_of(history: DataFrame, day: str) -> DataFrame:
    """The paper table as it was at the end of ``day`` (yyyy-MM-dd)."""
    at = F.lit(day).cast("date")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).drop("valid_from", "valid_to", "changed")
