"""Normalization jobs: records to the six Parquet tables, row counts and reloads.

``write_normalized`` is the production path: it sets invalid records aside in a
quarantine folder, materializes the kept record of each paper once (so the four
tables built from it do not each redo the per-id selection), writes the six
tables with their row counts observed during the write itself, and checks that
every bridge key resolves.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scholarlake.operators import tables
from scholarlake.operators.records import (
    invalid_records,
    keep_first_per_id,
    kept_records,
    latest_run_first,
    valid_records,
)
from scholarlake.schemas import TABLE_NAMES
from scholarlake.session import new_work_dir
from scholarlake.sources.keyed_table import KeyedTable
from scholarlake.sources.tables import read_table

# The four tables built from each paper's kept record, and the key that rows are replaced by.
PAPER_TABLES = {
    "paper": tables.paper_table,
    "paper_contributor": tables.paper_contributor,
    "paper_category": tables.paper_category,
    "paper_submission": tables.paper_submission,
}
TABLE_KEYS = {"contributor": "contributor_id", "category": "category_id"} | dict.fromkeys(PAPER_TABLES, "paper_id")

COUNTS = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])


def as_records(df: DataFrame) -> DataFrame:
    """Adds the optional record fields (version, submitter) as null where absent."""
    for name in ["version", "submitter"]:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def build_tables(valid: DataFrame, kept: DataFrame) -> dict[str, DataFrame]:
    """The six tables from valid records (dimensions) and kept records (the rest)."""
    return {
        "paper": tables.paper_table(kept),
        "contributor": tables.contributor_table(valid),
        "paper_contributor": tables.paper_contributor(kept),
        "category": tables.category_dim(valid),
        "paper_category": tables.paper_category(kept),
        "paper_submission": tables.paper_submission(kept),
    }


def write_tables(built: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Overwrite ``root/<table>`` for each table; returns the row counts observed while writing."""
    counts = {}
    for name in TABLE_NAMES:
        obs = Observation(f"rows_{name}")
        built[name].observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{root}/{name}"
        )
        counts[name] = int(obs.get["n"])
    return counts


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in TABLE_NAMES}


def orphan_keys(stored: dict[str, DataFrame]) -> DataFrame:
    """(check, n_orphans) for every bridge key that must resolve in its parent table."""
    checks = [
        ("paper_contributor.contributor_id", "paper_contributor", "contributor", "contributor_id"),
        ("paper_category.category_id", "paper_category", "category", "category_id"),
        ("paper_contributor.paper_id", "paper_contributor", "paper", "paper_id"),
        ("paper_category.paper_id", "paper_category", "paper", "paper_id"),
        ("paper_submission.paper_id", "paper_submission", "paper", "paper_id"),
    ]
    parts = []
    for label, child, parent, key in checks:
        missing = stored[child].select(key).join(stored[parent].select(key), key, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("n_orphans")).select(
            F.lit(label).alias("check"), "n_orphans"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_normalized(records: DataFrame, root: str, verify: bool = True) -> dict[str, int]:
    """Records to six tables under ``root``; returns rows written per table.

    Invalid records go to ``root/_quarantine``; kept records are staged once in
    ``root/_kept``. With ``verify`` every bridge key is checked against its
    parent table after the write, and the job fails if any is missing.
    """
    spark = records.sparkSession
    records = as_records(records)
    invalid_records(records).write.mode("overwrite").parquet(f"{root}/_quarantine")
    valid = valid_records(records)
    kept_records(valid).write.mode("overwrite").parquet(f"{root}/_kept")
    kept = spark.read.parquet(f"{root}/_kept")
    counts = write_tables(build_tables(valid, kept), root)
    if verify:
        bad = orphan_keys(read_tables(spark, root)).where(F.col("n_orphans") > 0)
        problems = bad.collect()  # at most five rows, one per check
        if problems:
            raise ValueError(f"unresolved keys in normalized tables: {problems}")
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(n, counts[n]) for n in TABLE_NAMES], COUNTS)


def normalize_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "feed_records")
    counts = write_normalized(records, new_work_dir(spark, "normalize_records"))
    return counts_frame(spark, counts)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "feed_records")
    counts = write_normalized(records, new_work_dir(spark, "table_row_counts"), verify=False)
    return counts_frame(spark, counts)


def parquet_tables_sink(records: DataFrame, root: str) -> DataFrame:
    """Write the six tables, read them back, and compare rows as multisets.

    Output: (table_name, n_rows read back, same). Built and stored rows are
    compared with ``exceptAll`` both ways, which keeps duplicates.
    """
    spark = records.sparkSession
    records = as_records(records)
    valid = valid_records(records)
    built = build_tables(valid, kept_records(valid))
    write_tables(built, root)
    stored = read_tables(spark, root)
    rows = []
    for name in TABLE_NAMES:
        a, b = built[name], stored[name].select(*built[name].columns)
        diff = a.exceptAll(b).limit(1).unionByName(b.exceptAll(a).limit(1))
        differing = diff.select(F.count(F.lit(1))).scalar()
        rows.append(
            b.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", (differing == 0).alias("same")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def parquet_tables_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "feed_records")
    return parquet_tables_sink(records, new_work_dir(spark, "parquet_tables_sink"))


def incremental_paper_table(records: DataFrame) -> DataFrame:
    """Final paper table of loading valid records date by date, upserting by id.

    The latest run_date holding an id supplies its record, then the newest
    updated, greatest title and summary; this one ordered pass equals applying
    the dates one at a time (see ``load_dates``).
    """
    valid = valid_records(as_records(records))
    kept = keep_first_per_id(valid, latest_run_first(valid))
    return tables.paper_table(kept, (F.col("run_date").alias("source_run_date"),))


def incremental_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_paper_table(read_table(spark, data_dir, "feed_records"))


def keep_newest(
    kept: KeyedTable, incoming: DataFrame, order: Callable[[DataFrame], list[Column]], version: int | None = None
) -> DataFrame:
    """Merge valid records into the stored kept record of each paper; returns those of the incoming ids.

    ``order`` decides between records of one id, as ``newest_first`` or ``latest_run_first``.
    """
    stored = kept.groups(incoming, before=version)
    if stored is not None:
        incoming = incoming.unionByName(stored.select(*incoming.columns))
    return kept.put(keep_first_per_id(incoming, order(incoming)), version)


def stored_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    return {name: KeyedTable(spark, f"{root}/{name}", [key]) for name, key in TABLE_KEYS.items()}


def complete_versions(stored: dict[str, KeyedTable]) -> list[int]:
    """Loads that have reached all tables, in order."""
    return sorted(set.intersection(*[set(table.versions()) for table in stored.values()]))


def load_records(records: DataFrame, root: str, order: Callable, version: int | None = None) -> None:
    """Bring the six tables under ``root`` up to date with more records.

    Only the buckets of the papers, contributors and categories that ``records`` name are rewritten.
    ``order`` is that of ``keep_newest``. Dimensions come first, so no bridge names a key that is
    not there. A version loaded again replaces its earlier attempt.
    """
    spark = records.sparkSession
    valid = valid_records(as_records(records))
    stored = stored_tables(spark, root)

    seen = tables.contributor_sightings(valid)
    known = stored["contributor"].groups(seen, before=version)
    seen = tables.merge_contributors(seen if known is None else seen.unionByName(known))
    stored["contributor"].put(seen, version)
    codes = tables.category_dim(valid)
    known = stored["category"].groups(codes, before=version)
    codes = codes if known is None else codes.unionByName(known)
    stored["category"].put(tables.unique_categories(codes), version)

    kept = keep_newest(KeyedTable(spark, f"{root}/_kept", ["id"]), valid, order, version)
    touched = kept.select(F.col("id").alias("paper_id"))
    for name, build in PAPER_TABLES.items():
        stored[name].put(build(kept), version, touched)


def loaded_tables(spark: SparkSession, root: str, loads_back: int = 0) -> dict[str, DataFrame]:
    """The six tables as of the newest load that has reached all of them, or of an earlier one."""
    stored = stored_tables(spark, root)
    complete = complete_versions(stored)[-1 - loads_back]
    found = {name: table.read(before=complete + 1) for name, table in stored.items()}
    return found | {"contributor": found["contributor"].drop("known_at")}


def load_dates(records: DataFrame, root: str, dates: list) -> dict[str, DataFrame]:
    """Load the records of each date in ``dates`` in order; returns the six tables.

    The latest date that holds a paper gives its record. Loading a date again changes nothing.
    """
    for day in dates:
        load_records(records.where(F.col("run_date") == F.lit(day)), root, latest_run_first)
    return loaded_tables(records.sparkSession, root)
