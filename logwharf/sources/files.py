"""Batch and streaming readers for file-based tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_PER_CORE = 1 << 30
MIN_BATCH_BYTES = 64 << 30


def read_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or ORC folder, inferring the schema from the files and partition columns from subfolders."""
    return spark.read.format(file_format).load(path)


def infer_parquet_schema(
    spark: SparkSession, path: str, if_none: StructType
) -> StructType:
    """Infer the schema of the Parquet files found recursively under ``path``, or return ``if_none`` if none exist."""
    try:
        return spark.read.parquet(path, recursiveFileLookup=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return if_none


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet file, or a folder recursively, without partition discovery."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream one file, or all files that arrive in a folder or its subfolders, oldest first.

    A large backlog is processed in micro-batches of ``batch_bytes``, by default enough to saturate the cluster.
    """
    if batch_bytes is None:
        batch_bytes = max(
            MIN_BATCH_BYTES,
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )
