"""Helpers to create, collect and broadcast DataFrames that are small enough to fit in one process."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from logwharf.scratch import materialize

# Spark's default broadcast join threshold. Data of this size also fits in a single task.
SMALL_BYTES = 10 << 20

# Only schemas, topic names and per-partition offsets are collected, never data that grows with the record count.
MAX_METADATA_ROWS = 200_000


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str | Sequence[str],
) -> DataFrame:
    """Create a DataFrame from tuples and either a schema or column names, whose types are then inferred.

    Converting through Arrow produces a local relation of known size, which needs no Python worker to scan.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    column_names = schema.names if isinstance(schema, StructType) else list(schema)
    columns = list(zip(*rows)) or [()] * len(column_names)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], column_names), schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes. It is huge if statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect a metadata DataFrame to the driver, raising ``ValueError`` if it exceeds ``MAX_METADATA_ROWS``."""
    collected = rows.take(MAX_METADATA_ROWS + 1)
    if len(collected) > MAX_METADATA_ROWS:
        raise ValueError(f"more than {MAX_METADATA_ROWS} {description}")
    return collected


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and add a broadcast hint if its files total at most ``SMALL_BYTES``.

    Spark cannot tell that an aggregate of a large table is small until it has started shuffling the other
    side of the join as well. A larger result gets no hint and uses a regular join.
    """
    materialized_df = materialize(df, "summary")
    return (
        materialized_df.hint("broadcast")
        if estimate_size_bytes(materialized_df) <= SMALL_BYTES
        else materialized_df
    )
