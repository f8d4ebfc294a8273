"""Record validity and one-record-per-paper selection.

A record is valid when it has an id and both of its timestamps are either empty
or a real instant. Invalid records are set aside, never normalized. Among the
valid records of one id the kept one is the newest by ``updated`` (an empty
``updated`` counts as oldest), ties broken by the greater title and then the
greater summary; the remaining fields only make the choice deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.time import is_valid_instant_or_empty, parse_instant


def is_valid_record(id_col: str = "id") -> Column:
    """True for a non-empty id whose published and updated are '' or real instants."""
    return F.coalesce(
        (F.col(id_col) != F.lit(""))
        & is_valid_instant_or_empty(F.col("published"))
        & is_valid_instant_or_empty(F.col("updated")),
        F.lit(False),
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(is_valid_record())


def invalid_records(records: DataFrame) -> DataFrame:
    return records.where(~is_valid_record())


# Content fields that decide between copies equal in updated, title and summary.
# They enter the ordering as one 64-bit hash, so the sort compares one number
# instead of lists, and fields outside this set (affiliations, authorships, the
# run and chunk a copy came in) are pruned from queries that do not use them.
TIE_FIELDS = [
    "published",
    "doi",
    "primary_category",
    "journal_ref",
    "comment",
    "authors",
    "categories",
    "version",
    "submitter",
]


def _tiebreak(records: DataFrame) -> list[Column]:
    present = [c for c in TIE_FIELDS if c in records.columns]
    return [F.xxhash64(*[F.col(c) for c in present]).desc()] if present else []


def newest_first(records: DataFrame) -> list[Column]:
    """Ordering that puts the record to keep first within one id."""
    return [
        parse_instant(F.col("updated")).desc_nulls_last(),
        F.col("title").desc_nulls_last(),
        F.col("summary").desc_nulls_last(),
    ] + _tiebreak(records)


def latest_run_first(records: DataFrame) -> list[Column]:
    """Ordering for incremental loads: the latest run_date wins, then newest_first."""
    return [F.col("run_date").desc_nulls_last()] + newest_first(records)


def keep_first_per_id(
    records: DataFrame, order: list[Column], id_col: str | list[str] = "id"
) -> DataFrame:
    """One row per id (or per combination of several columns): the first under ``order``.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task sends at most one row per id, which also bounds
    the cost of an id delivered many times.
    """
    w = Window.partitionBy(id_col).orderBy(*order)
    return (
        records.withColumn("_keep_rank", F.row_number().over(w))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def kept_records(records: DataFrame) -> DataFrame:
    """Valid records, one per id, all fields kept."""
    valid = valid_records(records)
    return keep_first_per_id(valid, newest_first(valid))


def paper_dedup(records: DataFrame) -> DataFrame:
    """The kept record of every paper id, with the fields the report shows."""
    return kept_records(records).select(
        "id", "title", "summary", "published", "updated", "authors", "categories"
    )
