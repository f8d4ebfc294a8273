"""Staged XML objects: listing, reading from storage and batching.

A staged object is a row ``(path, run_date, length, content)``.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators.ranking import global_positions

XML_SUFFIX = ".xml"


def is_xml_path(path: Column) -> Column:
    """Paths ending in '.xml' exactly (case matters, so '.XML' is not one)."""
    return path.endswith(XML_SUFFIX)


def xml_files(files: DataFrame) -> DataFrame:
    """Staged objects whose path ends in '.xml', at any depth."""
    return files.where(is_xml_path(F.col("path")))


def xml_file_scan(files: DataFrame, run_date: dt.date | str | Column) -> DataFrame:
    """(path, run_date, length) of the '.xml' objects under ``staging/<run_date>/``.

    Nested folders are included and empty files are kept (length 0). Only the
    path, date and length columns are read, so file contents never leave the
    scan.
    """
    day = run_date if isinstance(run_date, Column) else F.lit(str(run_date))
    prefix = F.concat(F.lit("staging/"), day.cast("string"), F.lit("/"))
    return xml_files(files).where(F.col("path").startswith(prefix)).select(
        "path", "run_date", F.col("length").cast("long").alias("length")
    )


def file_batch_limit(files: DataFrame, done: DataFrame | None = None, n: int = 5) -> DataFrame:
    """(path, batch): unfinished '.xml' files in binary path order, ``n`` per batch.

    Batch numbers come from each path's rank, so removing the files of finished
    batches and batching again gives the same assignment to the rest. The rank
    is a distributed global ordering over paths only; file contents are never read.
    """
    todo = xml_files(files).select("path")
    if done is not None:
        todo = todo.join(done.select("path"), "path", "left_anti")
    ranked = global_positions(todo, ["path"], "_rank")
    return ranked.select("path", F.floor(F.col("_rank") / F.lit(n)).cast("long").alias("batch"))


def empty_objects(spark: SparkSession, root: str) -> DataFrame:
    """(path) of the '.xml' objects under ``root`` that hold no byte, relative to ``root``.

    Spark's file sources give no row for them. One task lists the folder, as these sources
    themselves do before each read, and keeps only the empty objects.
    """

    def listed(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        for _ in batches:
            fs, base = pafs.FileSystem.from_uri(root)
            for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
                if info.is_file and info.size == 0 and info.path.endswith(XML_SUFFIX):
                    yield pa.RecordBatch.from_pydict({"path": [info.path.removeprefix(base.rstrip("/") + "/")]})

    return spark.range(1).repartition(1).mapInArrow(listed, "path string")
