"""Normalization of records into the six tables.

paper, contributor, paper_contributor, category, paper_category and
paper_submission. Dimension keys are hashes of the natural key
(``functions.keys.surrogate_key``), so bridges compute their keys locally and
need no join against a dimension; a dimension fails its build when two natural
keys share one key.

Dimensions are built from all valid records, bridges and paper rows from the
kept record of each paper (``operators.records``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.keys import surrogate_key
from scholarlake.functions.text import null_if_empty, record_version, work_id
from scholarlake.functions.time import parse_instant
from scholarlake.operators.records import valid_records


def _unique_key_dimension(values: DataFrame, key: str, value: str, what: str) -> DataFrame:
    """Distinct values with their hash key, failing if two values share a key.

    Grouping by the key (rather than the value) needs one shuffle with map-side
    combining, and min == max of the values proves the key is unique.
    """
    grouped = values.groupBy(surrogate_key(F.col(value)).alias(key)).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    return grouped.select(
        key,
        F.when(
            F.col("_lo") == F.col("_hi"), F.col("_lo")
        ).otherwise(
            F.raise_error(
                F.concat(F.lit(f"two {what} values share key "), F.col(key).cast("string"))
            ).cast("string")
        ).alias(value),
    )


def contributor_dim(records: DataFrame) -> DataFrame:
    """(contributor_id, name): every distinct non-null author name of the valid records."""
    names = valid_records(records).select(F.explode("authors").alias("name")).where(
        F.col("name").isNotNull()
    )
    return _unique_key_dimension(names, "contributor_id", "name", "contributor name")


def category_dim(records: DataFrame) -> DataFrame:
    """(category_id, category_code): every distinct non-empty category term of the valid records."""
    codes = valid_records(records).select(F.explode("categories").alias("category_code")).where(
        F.col("category_code").isNotNull() & (F.col("category_code") != "")
    )
    return unique_categories(codes)


def unique_categories(codes: DataFrame) -> DataFrame:
    """(category_id, category_code) rows without repeats, failing if two codes share a key."""
    return _unique_key_dimension(codes, "category_id", "category_code", "category code")


def contributor_affiliation(records: DataFrame) -> DataFrame:
    """(contributor_id, affiliation, known_at): each name's most recent non-empty affiliation.

    Most recent is the record with the newest updated instant; ties go to the
    greater affiliation. Grouped by the name's key so the result is already
    partitioned like ``contributor_dim`` and the final join needs no shuffle.
    """
    pairs = valid_records(records).select(
        parse_instant(F.col("updated")).alias("_ts"), F.explode("authorships").alias("a")
    ).where(
        F.col("a.name").isNotNull()
        & F.col("a.affiliation").isNotNull()
        & (F.col("a.affiliation") != "")
    )
    latest = F.max(F.struct(F.col("_ts"), F.col("a.affiliation").alias("affiliation")))
    return (
        pairs.groupBy(surrogate_key(F.col("a.name")).alias("contributor_id"))
        .agg(latest.alias("latest"))
        .select("contributor_id", "latest.affiliation", F.col("latest._ts").alias("known_at"))
    )


def contributor_sightings(records: DataFrame) -> DataFrame:
    """(contributor_id, name, affiliation, known_at): the contributor table, and when each affiliation was given."""
    return contributor_dim(records).join(contributor_affiliation(records), "contributor_id", "left")


def merge_contributors(sightings: DataFrame) -> DataFrame:
    """One row per contributor from the sightings of several loads, with the most recent affiliation."""
    given = F.max(F.when(F.col("affiliation").isNotNull(), F.struct("known_at", "affiliation")))
    names = _unique_key_dimension(sightings, "contributor_id", "name", "contributor name")
    latest = sightings.groupBy("contributor_id").agg(given.alias("given"))
    return names.join(latest, "contributor_id").select("contributor_id", "name", "given.affiliation", "given.known_at")


def contributor_table(records: DataFrame) -> DataFrame:
    """(contributor_id, name, affiliation)."""
    return contributor_sightings(records).select("contributor_id", "name", "affiliation")


def paper_project(kept: DataFrame) -> DataFrame:
    """The five coded paper columns as the record's text."""
    return kept.select(
        F.col("id").alias("paper_id"),
        "title",
        F.col("summary").alias("abstract"),
        F.col("published").alias("journal_publication_date"),
        F.col("updated").alias("updated_date"),
    )


def paper_table(kept: DataFrame, extra: tuple = ()) -> DataFrame:
    """The paper table from kept records: typed timestamps, optional fields null when ''.

    ``extra`` columns of the record are appended after the table's own.
    """
    return kept.select(
        F.col("id").alias("paper_id"),
        "title",
        F.col("summary").alias("abstract"),
        parse_instant(F.col("published")).alias("journal_publication_date"),
        parse_instant(F.col("updated")).alias("updated_date"),
        null_if_empty(F.col("journal_ref")).alias("journal_ref"),
        null_if_empty(F.col("comment")).alias("comment"),
        null_if_empty(F.col("doi")).alias("doi"),
        null_if_empty(F.col("primary_category")).alias("primary_category"),
        *extra,
    )


def author_positions(kept: DataFrame) -> DataFrame:
    """(paper_id, author_order, name): 1-based positions, null names numbered then dropped."""
    return (
        kept.select(F.col("id").alias("paper_id"), F.posexplode("authors").alias("_pos", "name"))
        .where(F.col("name").isNotNull())
        .select("paper_id", (F.col("_pos") + 1).cast("int").alias("author_order"), "name")
    )


def contributor_role(kept: DataFrame) -> DataFrame:
    """Author positions with role 'submitter' when the name equals the record's submitter."""
    return (
        kept.select(
            F.col("id").alias("paper_id"),
            "submitter",
            F.posexplode("authors").alias("_pos", "name"),
        )
        .where(F.col("name").isNotNull())
        .select(
            "paper_id",
            (F.col("_pos") + 1).cast("int").alias("author_order"),
            "name",
            F.when(
                F.col("submitter").isNotNull() & (F.col("submitter") == F.col("name")),
                F.lit("submitter"),
            )
            .otherwise(F.lit("author"))
            .alias("role"),
        )
    )


def paper_contributor(kept: DataFrame) -> DataFrame:
    """(paper_id, contributor_id, author_order, role); keys are hashed locally."""
    return contributor_role(kept).select(
        "paper_id",
        surrogate_key(F.col("name")).alias("contributor_id"),
        "author_order",
        "role",
    )


def paper_category(kept: DataFrame) -> DataFrame:
    """Distinct (paper_id, category_id) of each kept record's non-empty terms.

    Terms are made distinct inside each record's own list, so no shuffle is needed.
    """
    return kept.select(
        F.col("id").alias("paper_id"),
        F.explode(
            F.array_distinct(F.filter("categories", lambda c: c.isNotNull() & (c != "")))
        ).alias("code"),
    ).select("paper_id", surrogate_key(F.col("code")).alias("category_id"))


def paper_submission(kept: DataFrame) -> DataFrame:
    """(paper_id, submission_date, version, updated, submitter)."""
    return kept.select(
        F.col("id").alias("paper_id"),
        parse_instant(F.col("published")).alias("submission_date"),
        record_version(F.col("version"), F.col("id")).alias("version"),
        parse_instant(F.col("updated")).alias("updated"),
        null_if_empty(F.col("submitter")).alias("submitter"),
    )


def version_history(submissions: DataFrame) -> DataFrame:
    """Versions grouped by work: work_id, n_versions and the single latest row.

    Latest is the greatest version (null last), then newest updated, then the
    greatest paper_id. One pass of a window partitioned by work.
    """
    from pyspark.sql import Window

    with_work = submissions.withColumn("work_id", work_id(F.col("paper_id")))
    by_work = Window.partitionBy("work_id")
    ordered = by_work.orderBy(
        F.col("version").desc_nulls_last(),
        F.col("updated").desc_nulls_last(),
        F.col("paper_id").desc(),
    )
    return with_work.select(
        "paper_id",
        "work_id",
        "version",
        F.count(F.lit(1)).over(by_work).alias("n_versions"),
        (F.row_number().over(ordered) == 1).alias("is_latest"),
    )


def surrogate_key_report(records: DataFrame) -> DataFrame:
    """(kind, natural_key, key_id, collides) for both dimensions' natural keys."""
    from pyspark.sql import Window

    valid = valid_records(records)
    names = valid.select(F.lit("contributor").alias("kind"), F.explode("authors").alias("natural_key"))
    names = names.where(F.col("natural_key").isNotNull())
    codes = valid.select(F.lit("category").alias("kind"), F.explode("categories").alias("natural_key"))
    codes = codes.where(F.col("natural_key").isNotNull() & (F.col("natural_key") != ""))
    keys = names.unionByName(codes).distinct().withColumn("key_id", surrogate_key(F.col("natural_key")))
    per_key = Window.partitionBy("kind", "key_id")
    return keys.select(
        "kind", "natural_key", "key_id", (F.count(F.lit(1)).over(per_key) > 1).alias("collides")
    )
