"""Loads of the six tables that can be taken back, one harvest date at a time.

Beside the six tables lies what each date said about every paper, contributor and category. Loading a
date replaces what it said, withdrawing it replaces that by nothing; the rows of the tables that the
date touches are then derived again from the dates that are left.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.functions.keys import surrogate_key
from scholarlake.functions.time import parse_instant
from scholarlake.operators import tables
from scholarlake.operators.records import keep_first_per_id, latest_run_first, newest_first, valid_records
from scholarlake.plans.normalize import PAPER_TABLES, as_records, complete_versions, stored_tables
from scholarlake.plans.records import VALID_RECORDS_SQL
from scholarlake.session import new_work_dir
from scholarlake.sources.keyed_table import KeyedTable
from scholarlake.sources.tables import read_table, store

SAID_KEYS = {"paper": "id", "contributor": "contributor_id", "category": "category_id"}

WITHDRAWN = "paper_id string, effect string, title string, updated_date timestamp, source_run_date date"

WITHDRAW_LOAD_SQL = "WITH " + VALID_RECORDS_SQL + """,
days AS (SELECT run_date, count(*) AS n, run_date = max(run_date) OVER () AS newest FROM feed_records GROUP BY run_date),
withdrawn AS (SELECT run_date AS day FROM days ORDER BY newest, n DESC, run_date DESC LIMIT 1),
remaining AS (
  SELECT id, title, upd_ts, run_date FROM valid, withdrawn WHERE run_date <> day
  QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY run_date DESC, upd_ts DESC NULLS LAST, title DESC, summary DESC) = 1)
SELECT held.id AS paper_id,
  CASE WHEN r.id IS NULL THEN 'removed' WHEN r.run_date > day THEN 'kept' ELSE 'restored' END AS effect,
  r.title, r.upd_ts AS updated_date, r.run_date AS source_run_date
FROM (SELECT DISTINCT id, day FROM valid, withdrawn WHERE run_date = day) AS held
LEFT JOIN remaining AS r ON r.id = held.id"""


def _said_of_papers(valid: DataFrame) -> DataFrame:
    """The record of each paper and date."""
    return keep_first_per_id(valid, newest_first(valid), ["id", "run_date"])


def _said_of_contributors(valid: DataFrame) -> DataFrame:
    """(contributor_id, run_date, name, known_at, affiliation): each name with its latest affiliation of the date."""
    names = valid.select("run_date", F.explode("authors").alias("name"), F.lit(None).alias("given"))
    given = F.struct(parse_instant(F.col("updated")).alias("known_at"), F.col("_a.affiliation").alias("affiliation"))
    placed = valid.select("run_date", "updated", F.explode("authorships").alias("_a")).where("_a.affiliation != ''")
    placed = placed.select("run_date", F.col("_a.name").alias("name"), given.alias("given"))
    # Only names in a record's list of authors are contributors.
    return (
        names.select("run_date", "name", F.lit(True).alias("listed"), F.col("given").cast(placed.schema["given"].dataType))
        .unionByName(placed.withColumn("listed", F.lit(False)))
        .where("name is not null")
        .groupBy("run_date", "name")
        .agg(F.max("given").alias("given"), F.max("listed").alias("listed"))
        .select(surrogate_key(F.col("name")).alias("contributor_id"), "run_date", "name", "listed", "given.*")
    )


def _said_of_categories(valid: DataFrame) -> DataFrame:
    codes = valid.select("run_date", F.explode("categories").alias("category_code")).where("category_code != ''")
    return codes.distinct().withColumn("category_id", surrogate_key(F.col("category_code")))


def _contributors(said: DataFrame) -> DataFrame:
    listed = said.where("listed").select("contributor_id").distinct()
    return tables.merge_contributors(said.join(listed, "contributor_id", "left_semi"))


def replace_dates(records: DataFrame, root: str, dates: list[dt.date]) -> DataFrame:
    """Let ``records`` be all that was harvested on ``dates``; returns the papers touched.

    The result has the kept record of each paper that the dates named before or name now, with null
    for all but ``id`` where no date is left that holds it. All six tables change with the
    publication of the last one. Their earlier versions stay as a backup (see ``normalize.loaded_tables``).
    """
    spark = records.sparkSession
    valid = valid_records(as_records(records)).where(F.col("run_date").isin(dates))
    said = {name: KeyedTable(spark, f"{root}/_said/{name}", [key]) for name, key in SAID_KEYS.items()}
    stored = stored_tables(spark, root)
    # Versions after the last complete one are those of loads that failed halfway.
    new = max(complete_versions(stored), default=-1) + 1
    version = max([new, *[v + 1 for table in (*said.values(), *stored.values()) for v in table.versions()]])

    def say(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store what the dates say now; returns the keys touched and all that is said of them."""
        key, before = SAID_KEYS[name], said[name].read(before=new)
        touched = rows.select(key)
        if before is not None:
            touched = touched.unionByName(before.where(F.col("run_date").isin(dates)).select(key))
        touched = store(touched.distinct(), f"{root}/_touched/{version}/{name}")
        others = said[name].groups(touched, before=new)
        if others is not None:
            rows = rows.unionByName(others.where(~F.col("run_date").isin(dates)).select(*rows.columns))
        return touched, said[name].put(rows, version, touched, new)

    touched, rows = say("contributor", _said_of_contributors(valid))
    stored["contributor"].put(_contributors(rows), version, touched, new)
    touched, rows = say("category", _said_of_categories(valid))
    stored["category"].put(tables.unique_categories(rows), version, touched, new)
    touched, rows = say("paper", _said_of_papers(valid))
    kept = store(keep_first_per_id(rows, latest_run_first(rows)), f"{root}/_touched/{version}/kept")
    papers = touched.select(F.col("id").alias("paper_id"))
    for name, build in PAPER_TABLES.items():
        stored[name].put(build(kept), version, papers, new)
    return touched.join(kept, "id", "left")


def withdraw_date(spark: SparkSession, root: str, date: dt.date) -> DataFrame:
    """Take a harvest date out of the tables under ``root``, as if it had never been loaded.

    Returns (paper_id, effect, title, updated_date, source_run_date) of each paper that the date holds:
    'removed' if no other date does, 'kept' if a later date gives its values, else 'restored' to those of
    an earlier date. Withdrawing a date again touches nothing; ``replace_dates`` loads it again.
    """
    nothing = KeyedTable(spark, f"{root}/_said/paper", ["id"]).read().limit(0)
    left = replace_dates(nothing, root, [date])
    effect = F.when(F.col("run_date").isNull(), "removed").when(F.col("run_date") > F.lit(date), "kept")
    return left.select(
        F.col("id").alias("paper_id"),
        effect.otherwise("restored").alias("effect"),
        "title",
        parse_instant(F.col("updated")).alias("updated_date"),
        F.col("run_date").alias("source_run_date"),
    )


def fullest_date(records: DataFrame) -> dt.date:
    """The run_date with most records, the latest of equals; the newest date only if there is no other."""
    days = records.groupBy("run_date").count()
    newest = F.col("run_date") == days.agg(F.max("run_date")).scalar()
    return days.orderBy(newest, F.desc("count"), F.desc("run_date")).first()["run_date"]


def withdraw_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates, then withdraw the fullest one."""
    records = read_table(spark, data_dir, "feed_records")
    root = new_work_dir(spark, "withdraw_load")
    dates = [row[0] for row in records.select("run_date").distinct().collect()]
    if not dates:
        return spark.createDataFrame([], WITHDRAWN)
    replace_dates(records, root, dates)
    return withdraw_date(spark, root, fullest_date(records))
