"""Affiliations that authors left out, inferred from where they and their co-authors worked.

Every authorship has hints: its author in that month, its author beside each co-author, and the
work itself. Authorships with an affiliation vote for it under their hints; each authorship then
adds up the votes under its own, without the one it cast itself. Votes are counted before anything
is joined, so an author of a third of all works costs no more than others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.unicode import person_keys
from scholarlake.sources.tables import store

PERIOD_DAYS = 30
# Votes of an authorship. Its month's votes also count for the months around it, halved for each
# month between.
WITH_COAUTHOR, SAME_MONTH, SAME_WORK = 192, 64, 16
MONTHS_AROUND = 6
COAUTHORS = 16  # of larger teams, those with the smallest hashes, which are the same in each work
LEADING = 8  # affiliations considered under one hint
HINT = ["kind", "who", "beside"]


def _hint(kind: str, who: Column, beside: Column, votes: int) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), who.alias("who"), beside.cast("string").alias("beside"), F.lit(votes).alias("votes")
    )


def _authorships(works: DataFrame) -> DataFrame:
    """(work_id, author_order, affiliation, hints) of every authorship."""
    named = works.select(
        "work_id",
        F.floor(F.unix_date("published") / PERIOD_DAYS).alias("period"),
        "authorships",
        person_keys(F.transform("authorships", lambda a: a["name"])).alias("people"),
    )
    team = F.array_sort(
        F.transform(F.array_distinct(F.filter("people", lambda p: p != "")), lambda p: F.struct(F.xxhash64(p), p.alias("p")))
    )
    named = named.withColumn("team", F.slice(team, 1, COAUTHORS + 1)["p"])
    rows = named.select("work_id", "period", "people", "team", F.posexplode("authorships").alias("_at", "_a"))
    rows = rows.where("_a is not null").withColumn("person", F.element_at("people", F.col("_at") + 1))
    coauthors = F.slice(F.filter("team", lambda p: p != F.col("person")), 1, COAUTHORS)
    of_person = F.concat(
        F.array(_hint("month", F.col("person"), F.col("period"), SAME_MONTH)),
        F.transform(coauthors, lambda p: _hint("coauthor", F.col("person"), p, WITH_COAUTHOR)),
    )
    of_work = F.array(_hint("work", F.col("work_id").cast("string"), F.lit(""), SAME_WORK))
    return rows.select(
        "work_id",
        (F.col("_at") + 1).alias("author_order"),
        F.when(F.col("_a.affiliation").rlike(r"\p{L}"), F.col("_a.affiliation")).alias("affiliation"),
        F.when(F.col("person") == "", of_work).otherwise(F.concat(of_work, of_person)).alias("hints"),
    )


def _leading(rows: DataFrame) -> DataFrame:
    """The affiliations with most votes under each hint, one more than are considered."""
    cast = rows.where("affiliation is not null").select("affiliation", F.inline("hints"))
    votes = cast.groupBy(*HINT, "affiliation").agg(F.sum("votes").alias("votes"))
    apart = F.explode(F.sequence(F.lit(-MONTHS_AROUND), F.lit(MONTHS_AROUND)))
    around = (
        votes.where("kind = 'month'")
        .select("*", apart.alias("apart"))
        .withColumn("beside", (F.col("beside").cast("long") + F.col("apart")).cast("string"))
        .groupBy(*HINT, "affiliation")
        .agg(F.sum(F.expr("shiftright(votes, abs(apart))")).alias("votes"))
    )
    most = Window.partitionBy(*HINT).orderBy(F.desc("votes"), "affiliation")
    return (
        votes.where("kind != 'month'")
        .unionByName(around)
        .withColumn("place", F.row_number().over(most))
        .where(F.col("place") <= LEADING + 1)
        .groupBy(*HINT)
        .agg(F.collect_list(F.struct("votes", "affiliation")).alias("leading"))
    )


def complete_affiliations(works: DataFrame, folder: str) -> DataFrame:
    """(work_id, author_order, affiliation, inferred, completed) of every authorship that is not null.

    ``works`` has work_id, published and authorships (name, affiliation). An affiliation without a
    letter counts as left out. An authorship's own affiliation never influences its ``inferred``,
    which is null if nothing hints at one. Authors are told apart by last name and first initial.
    ``folder`` keeps the intermediate rows.
    """
    rows = store(_authorships(works), folder)
    asked = rows.select("work_id", "author_order", F.col("affiliation").alias("own"), F.inline("hints"))
    asked = asked.withColumnRenamed("votes", "own_votes").join(_leading(rows), HINT)
    # Without its own vote an affiliation can only fall, so one more than needed is enough.
    of_others = F.transform(
        "leading",
        lambda c: F.struct(
            (F.when(c["affiliation"].eqNullSafe(F.col("own")), F.col("own_votes")).otherwise(0) - c["votes"]).alias("less"),
            c["affiliation"].alias("inferred"),
        ),
    )
    considered = F.slice(F.array_sort(F.filter(of_others, lambda c: c["less"] < 0)), 1, LEADING)
    authorship = ["work_id", "author_order"]
    best = (
        asked.select(*authorship, F.inline(considered))
        .groupBy(*authorship, "inferred")
        .agg(F.sum("less").alias("less"))
        .groupBy(*authorship)
        .agg(F.min_by("inferred", F.struct("less", "inferred")).alias("inferred"))
    )
    return (
        rows.drop("hints")
        .join(best, authorship, "left")
        .withColumn("completed", F.coalesce("affiliation", "inferred"))
    )


def inference_report(completed: DataFrame) -> DataFrame:
    """(checked, right, share): given affiliations that another work has too, and those inferred rightly."""
    given = completed.where("affiliation is not null")
    works = given.groupBy("affiliation").agg(F.min("work_id").alias("a"), F.max("work_id").alias("b"))
    checked = given.join(works.where("a < b"), "affiliation", "left_semi")
    right = F.count_if(F.col("inferred").eqNullSafe(F.col("affiliation")))
    return checked.agg(F.count(F.lit(1)).alias("checked"), right.alias("right")).withColumn(
        "share", F.try_divide("right", "checked")
    )
