"""The end-to-end job: fetched pages to the six normalized tables.

Harvest stages the pages and stores run manifests; only each date's latest
SUCCESS run is published. Parsing reads the published snapshot from storage
(never the raw pages), writes records as JSON Lines per date and page and
sets unparsable pages aside. Normalization admits a date only when its stored
manifests hold a SUCCESS, validates records, and writes the six tables. Each
stage reads what the previous one wrote, so a lost executor re-runs at most
one stage's tasks and no plan carries the whole lineage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import runs
from scholarlake.operators.parse import document_outcomes, entry_rows, parse_documents
from scholarlake.plans.harvest import PAGE_RECORD_COLUMNS, harvest_run
from scholarlake.plans.normalize import counts_frame, write_normalized
from scholarlake.session import new_work_dir
from scholarlake.sources import runs_io
from scholarlake.sources.jsonl import write_records_jsonl
from scholarlake.sources.tables import read_table
from scholarlake.schemas import ENTRY
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

PAGE_RECORD = StructType(
    [
        StructField("run_id", LongType()),
        StructField("start_index", LongType()),
        StructField("entry_pos", IntegerType()),
        StructField("run_date", DateType()),
    ]
    + list(ENTRY.fields)
)


def feed_to_tables(pages: DataFrame, root: str) -> dict[str, int]:
    spark = pages.sparkSession
    harvest_run(pages, f"{root}/harvest")
    published = runs_io.read_snapshot(spark, f"{root}/harvest/latest")
    parsed = parse_documents(published, "body", ["run_id", "start_index", "run_date"])
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    document_outcomes(parsed, ["run_id", "start_index", "run_date"]).where(~F.col("ok")).write.mode(
        "overwrite"
    ).parquet(f"{root}/page_quarantine")
    records = entry_rows(parsed, ["run_id", "start_index", "run_date"]).select(*PAGE_RECORD_COLUMNS)
    page_key = F.concat(F.col("run_id").cast("string"), F.lit("_"), F.col("start_index").cast("string"))
    write_records_jsonl(records.withColumn("page", page_key), f"{root}/records", source="page")
    stored = (
        spark.read.schema(PAGE_RECORD).json(f"{root}/records").select(*[f.name for f in PAGE_RECORD.fields])
    )
    manifests = runs_io.read_manifests(spark, f"{root}/harvest/manifests")
    good = manifests.where("successful").select(
        "run_id", "run_date", "timestamp_utc", "status"
    )
    admitted = runs.etl_gate(stored, good)
    return write_normalized(admitted, f"{root}/tables")


def feed_to_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = feed_to_tables(read_table(spark, data_dir, "feed_pages"), new_work_dir(spark, "feed_to_tables"))
    return counts_frame(spark, counts)
