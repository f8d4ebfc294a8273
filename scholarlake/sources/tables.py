"""Access to the input tables stored as Parquet in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_in_arrival_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table plus ``_file`` and ``_row``: file path and row index, which give table order."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet, replacing an earlier write, and read it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
