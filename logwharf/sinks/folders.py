"""Append to plain Parquet or ORC directories that any engine can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from logwharf.session import partitioned_write_settings

# Values that are portable as directory names: short, printable ASCII, with no leading or trailing spaces.
# They must not start with the prefix of a hashed value or of Spark's null partition name.
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?![ ~]|__HIVE_DEFAULT)[ -~]{1,64}(?<! )\z"
_HASHED_VALUE_PREFIX = "~"


def partition_value_sql(column: str) -> str:
    """Build a SQL expression that returns a string column's value if it is path-safe, otherwise its prefixed hash."""
    return f"IF(`{column}` RLIKE r'{_SAFE_PARTITION_VALUE_PATTERN}', `{column}`, concat('{_HASHED_VALUE_PREFIX}', sha1(`{column}`)))"


def _exact_column_name(column: str) -> str:
    return f"{column}_exact"


def _is_string_column(schema: StructType, column: str | None) -> bool:
    return column is not None and isinstance(schema[column].dataType, StringType)


def get_storage_schema(schema: StructType, partition_by: str | None) -> StructType:
    """Return the schema that ``encode_partition_values`` produces for ``schema``."""
    if (
        not _is_string_column(schema, partition_by)
        or _exact_column_name(partition_by) in schema.names
    ):
        return schema
    return StructType(list(schema)).add(_exact_column_name(partition_by), "string")


def encode_partition_values(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Encode partition values so they are safe to use as directory names.

    Some values do not round-trip: the empty string reads back as null, and long or non-ASCII names fail
    on some file systems. These are replaced with a hash, and the original is stored in ``<name>_exact``.
    """
    if not _is_string_column(df.schema, partition_by):
        return df
    value = F.col(partition_by)
    unsafe_value = F.when(~value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value)
    return df.withColumns(
        {
            partition_by: F.expr(partition_value_sql(partition_by)),
            _exact_column_name(partition_by): unsafe_value,
        }
    )


def decode_partition_values(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Restore the partition values hashed by ``encode_partition_values``.

    Hashed and unhashed partitions are scanned separately, so partition pruning still applies.
    """
    if partition_by is None or _exact_column_name(partition_by) not in df.columns:
        return df
    is_hashed = F.col(partition_by).startswith(_HASHED_VALUE_PREFIX).eqNullSafe(True)
    decoded_df = df.where(is_hashed).withColumn(
        partition_by, F.col(_exact_column_name(partition_by))
    )
    return (
        df.where(~is_hashed)
        .unionByName(decoded_df)
        .drop(_exact_column_name(partition_by))
    )


def bulk_append(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Append all rows without shuffling, looking up keys or modifying existing files."""
    df.write.mode("append").format(file_format).save(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, file_format: str = "parquet"
) -> None:
    """Append rows partitioned by a column. Rebalancing limits small files and splits skewed partitions across tasks."""
    with partitioned_write_settings(df.sparkSession):
        df.hint("rebalance", partition_by).write.save(
            path, file_format, "append", partition_by
        )


def insert(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Append rows without deduplicating, optionally partitioned by a column that may hold any value."""
    if partition_by is None:
        bulk_append(df, path, file_format)
    else:
        write_partitioned(
            encode_partition_values(df, partition_by), path, partition_by, file_format
        )


def read_inserted(
    spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """Read a Parquet directory written by ``insert``, restoring the original partition values."""
    encoded_df = spark.read.schema(get_storage_schema(schema, partition_by)).parquet(
        path
    )
    return decode_partition_values(encoded_df, partition_by).select(*schema.names)
