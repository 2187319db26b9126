"""Readers for line-oriented text sources."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.schemas import NUMBERED_LINE_SCHEMA, TEXT_LINE_SCHEMA
from logwharf.sources.files import stream_files


def stream_lines(
    spark: SparkSession, source: str, file_format: str = "text"
) -> DataFrame:
    """Stream ``(received_at, line_text)`` from ``socket://host:port`` or from files.

    Lines from a socket or text files are timestamped on read. Parquet files hold a recorded feed with
    its own timestamps. A socket cannot be replayed, so only file sources can restart without data loss.
    """
    url = urlsplit(source)
    if url.scheme == "socket":
        options = {"host": url.hostname, "port": url.port, "includeTimestamp": True}
        lines_df = spark.readStream.format("socket").options(**options).load()
        return lines_df.select("timestamp", "value").toDF(*TEXT_LINE_SCHEMA.names)
    if file_format == "text":
        lines_df = stream_files(spark, source, "value string", file_format)
        return lines_df.select(F.current_timestamp(), "value").toDF(
            *TEXT_LINE_SCHEMA.names
        )
    return stream_files(spark, source, TEXT_LINE_SCHEMA, file_format)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file as ``(line_no, line_text)``. Line numbers increase monotonically, with gaps between splits."""
    lines_df = spark.read.text(path)
    if len(lines_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} holds several files, whose lines have no common order"
        )
    return lines_df.select(F.monotonically_increasing_id(), "value").toDF(
        *NUMBERED_LINE_SCHEMA.names
    )
