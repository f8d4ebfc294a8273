"""Jobs over staged XML files (the ``staged_files`` table of a data folder).

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
strict parse runs once per document on the executors; the jobs select what
they need from its flat output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators.parse import document_outcomes, entry_rows, parse_documents
from scholarlake.operators.records import is_valid_record
from scholarlake.session import new_work_dir
from scholarlake.sources.files import file_batch_limit, xml_file_scan, xml_files
from scholarlake.sources.jsonl import read_records_jsonl, write_records_jsonl
from scholarlake.sources.tables import read_table, store

PARSED_COLUMNS = [
    "path",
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


def staged_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_files(read_table(spark, data_dir, "staged_files"))


def parse_staged(files: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The flat parse output of staged '.xml' files, keyed by path and run_date."""
    return parse_documents(xml_files(files), "content", ["path", "run_date"], fields)


def parsed_records(files: DataFrame) -> DataFrame:
    """One record per entry of every readable '.xml' file."""
    return entry_rows(parse_staged(files), ["path", "run_date"]).select(*PARSED_COLUMNS)


def parse_staged_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_staged(read_table(spark, data_dir, "staged_files"), new_work_dir(spark, "parse_staged"))


def convert_staged(files: DataFrame, root: str) -> DataFrame:
    """Parse staged files once and store the results under ``root``; returns the records.

    ``records`` holds one JSON Lines output per readable file, ``quarantine`` the others
    with the reason, and ``summary`` the files found, converted and failed per date.
    """
    parsed = store(parse_staged(files), f"{root}/parsed")
    outcomes = document_outcomes(parsed, ["path", "run_date"])
    outcomes.where("not ok").write.mode("overwrite").parquet(f"{root}/quarantine")
    batch_summary(outcomes).write.mode("overwrite").parquet(f"{root}/summary")
    records = entry_rows(parsed, ["path", "run_date"]).select(*PARSED_COLUMNS)
    write_records_jsonl(records, f"{root}/records")
    return records


def parse_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every file; those set aside are also stored for reprocessing."""
    root = new_work_dir(spark, "parse_quarantine")
    parsed = parse_staged(read_table(spark, data_dir, "staged_files"), fields=[])
    outcomes = store(document_outcomes(parsed, ["path"]).select("path", "ok", "reason"), f"{root}/outcomes")
    outcomes.where("not ok").write.parquet(f"{root}/quarantine")
    return outcomes


def file_entry_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_staged(read_table(spark, data_dir, "staged_files"), fields=[])
    return (
        document_outcomes(parsed, ["path"])
        .where("ok")
        .select(
            "path",
            F.col("n_entries").cast("long").alias("n_entries"),
            (F.col("n_entries") == 0).alias("is_empty"),
        )
    )


def parse_batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_staged(read_table(spark, data_dir, "staged_files"), fields=[])
    return batch_summary(document_outcomes(parsed, ["path", "run_date"]))


def batch_summary(outcomes: DataFrame) -> DataFrame:
    """Files found, converted and failed per run_date."""
    return outcomes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if("ok").alias("success"),
        F.count_if(~F.col("ok")).alias("fail"),
    )


def _entries(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    parsed = parse_staged(read_table(spark, data_dir, "staged_files"), fields=fields)
    return entry_rows(parsed, ["path"], fields)


def entry_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir, ["id"]).select(
        "path", "entry_pos", F.col("id").alias("entry_id")
    )


def entry_scalars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["id", "title", "summary", "published", "updated", "doi", "journal_ref", "comment"]
    return _entries(spark, data_dir, fields).select("path", "entry_pos", *fields)


def entry_primary_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir, ["primary_category"])


def entry_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir, ["authors"])


def entry_affiliations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir, ["affiliations", "authorships"])


def entry_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir, ["categories"])


def xml_file_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the latest staged date."""
    files = read_table(spark, data_dir, "staged_files")
    latest = files.select(F.max("run_date")).scalar()
    return xml_file_scan(files, latest)


def file_batch_limit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_batch_limit(read_table(spark, data_dir, "staged_files"))


def jsonl_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records written as JSON Lines per input file, then read back from all dates."""
    root = new_work_dir(spark, "jsonl_round_trip")
    write_records_jsonl(parse_staged_files_job(spark, data_dir), root)
    return read_records_jsonl(spark, root)


def flow_completion(files: DataFrame, root: str) -> DataFrame:
    """Per run_date: files staged, parsed, unparsed; records; ids loaded into paper and lost.

    An id reaches the paper table when any record carrying it is valid, on any
    date. The parse output is first reduced by (run_date, id) in one shuffle
    (document outcome rows have a null id) and stored under ``root``; both the per-date
    file counts and the per-id decision read what is stored, so every document is
    parsed once and no join against the paper table is needed.
    """
    parsed = parse_staged(files, fields=["id", "published", "updated"])
    is_doc = F.col("entry_pos").isNull()
    reduced = parsed.groupBy("run_date", "id").agg(
        F.count_if(is_doc).alias("_staged"),
        F.count_if(is_doc & F.col("ok")).alias("_parsed"),
        F.count_if(~is_doc).alias("_records"),
        F.max(F.when(~is_doc, is_valid_record())).alias("_valid"),
    )
    reduced = store(reduced, f"{root}/reduced")
    per_date = reduced.groupBy("run_date").agg(
        F.sum("_staged").alias("staged"),
        F.sum("_parsed").alias("parsed"),
        F.sum("_records").alias("records"),
    )
    per_id = (
        reduced.where(F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy("id")
        .agg(F.max("_valid").alias("_loaded"), F.collect_set("run_date").alias("_dates"))
    )
    per_date_ids = (
        per_id.select("_loaded", F.explode("_dates").alias("run_date"))
        .groupBy("run_date")
        .agg(F.count_if("_loaded").alias("loaded"), F.count_if(~F.col("_loaded")).alias("lost_ids"))
    )
    out = per_date.where(F.col("staged") > 0).join(per_date_ids, "run_date", "left")
    lost = F.coalesce("lost_ids", F.lit(0))
    return out.select(
        "run_date",
        "staged",
        "parsed",
        (F.col("staged") - F.col("parsed")).alias("unparsed"),
        "records",
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        lost.alias("lost_ids"),
        ((F.col("staged") == F.col("parsed")) & (lost == 0)).alias("complete"),
    )


def flow_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_completion(read_table(spark, data_dir, "staged_files"), new_work_dir(spark, "flow_completion"))


# The XML files of the latest date (DuckDB dialect).
XML_FILE_SCAN_SQL = """
WITH latest AS (SELECT max(run_date) AS run_date FROM staged_files)
SELECT path, run_date, octet_length(content) AS length FROM staged_files JOIN latest USING (run_date)
WHERE starts_with(path, 'staging/' || run_date || '/') AND path LIKE '%.xml'"""
