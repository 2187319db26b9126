"""Handling of rejected rows: fail the job by default, or optionally quarantine and skip them.

Each run or micro-batch with rejected rows adds one directory, ``<quarantine>/rejected_on=<date>/run_<id>``.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwharf.functions.times import utc_date
from logwharf.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS, REASON_COLUMN
from logwharf.session import cached
from logwharf.small_tables import create_local_df
from logwharf.sources.files import read_files, infer_parquet_schema
from logwharf.storage import Folder, unique_name

# The progress key under which a commit records the quarantine path, date partition and run of its rejected rows.
QUARANTINE_PROGRESS_KEY = "quarantined"

# Columns added by decoders. They are not quarantined because they can be recomputed from the original row.
_DERIVED_COLUMNS = ["schema_id", "body", "record", "value_json"]

_REJECTED_RECORD_SCHEMA = StructType(list(ENVELOPE_SCHEMA)).add(REASON_COLUMN, "string")


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``, for reports that only count readable records."""
    return df.where(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``, dropping the columns added by decoders."""
    return df.where(F.col(REASON_COLUMN).isNotNull()).drop(*_DERIVED_COLUMNS)


def fail_on_rejected(df: DataFrame) -> DataFrame:
    """Add a lazy check that raises an error with the reason and position when a rejected row is evaluated."""
    position = [
        F.concat(F.lit(f"{name}="), F.col(name))
        for name in POSITION_COLUMNS
        if name in df.columns
    ]
    # Including the partition ID also prevents the optimizer from pushing later filters ahead of this check.
    split_label = F.concat(F.lit("in input split "), F.spark_partition_id())
    message = F.concat_ws(" ", F.lit("bad row:"), REASON_COLUMN, *position, split_label)
    return df.where(
        F.when(F.col(REASON_COLUMN).isNull(), True).otherwise(F.raise_error(message))
    ).drop(REASON_COLUMN)


def write_to_quarantine(rejected_df: DataFrame, quarantine_path: str) -> None:
    """Atomically append rows to the quarantine."""
    publish_staged_rejects(
        rejected_df.sparkSession, _stage_rejected(rejected_df, quarantine_path)
    )


@contextmanager
def screened(
    df: DataFrame, quarantine_path: str | None
) -> Iterator[tuple[DataFrame, dict]]:
    """Decode a batch once and yield its valid rows and quarantine progress, which the caller must commit together.

    Rejected rows are staged first and only published after that commit. A retry, which may validate against
    newer registry schemas, therefore sees no output from the failed attempt, and each row ends up in exactly one place.
    Jobs must call ``publish_staged_rejects`` on startup, in case the previous run stopped right after a commit.
    """
    if quarantine_path is None:
        yield fail_on_rejected(df), {}
        return
    with cached(
        df.withColumn(
            "msg_value", F.when(F.col(REASON_COLUMN).isNotNull(), F.col("msg_value"))
        )
    ) as cached_df:
        progress = _stage_rejected(filter_rejected(cached_df), quarantine_path)
        yield filter_valid(cached_df), progress
    publish_staged_rejects(df.sparkSession, progress)


def publish_staged_rejects(spark: SparkSession, progress: Mapping) -> None:
    """Publish the rejected rows referenced by the committed ``progress``, if they are still staged."""
    if QUARANTINE_PROGRESS_KEY in progress:
        quarantine_path, date_partition, run_name = progress[QUARANTINE_PROGRESS_KEY]
        folder = Folder(spark, f"{quarantine_path}/{date_partition}")
        if folder.exists(f"_{run_name}"):
            folder.publish(f"_{run_name}", run_name)


def validate_batch(df: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Return a batch's valid rows. Rejected rows fail the job, or are quarantined if ``quarantine_path`` is set."""
    if quarantine_path is None:
        return fail_on_rejected(df)
    write_to_quarantine(filter_rejected(df), quarantine_path)
    return filter_valid(df)


def validate_batch_eagerly(df: DataFrame, quarantine_path: str | None = None) -> None:
    """Handle rejected rows like ``validate_batch``, but fail immediately rather than when the valid rows are read."""
    if quarantine_path is None:
        fail_on_rejected(filter_rejected(df)).count()
    else:
        write_to_quarantine(filter_rejected(df), quarantine_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the quarantined rows, deduplicating topic records that were redelivered or retried."""
    df = read_files(
        spark,
        quarantine_path,
        infer_parquet_schema(spark, quarantine_path, if_none=_REJECTED_RECORD_SCHEMA),
    )
    return df.distinct() if set(POSITION_COLUMNS) <= set(df.columns) else df


def read_rejected_for_commits(
    spark: SparkSession, quarantine_entries: Sequence[Sequence[str]]
) -> DataFrame:
    """Read the rejected records referenced by the given commits' quarantine entries, one row per delivery."""
    paths = ["/".join(entry) for entry in quarantine_entries]
    existing_paths = [path for path in paths if Folder(spark, path).exists(".")]
    return (
        spark.read.schema(ENVELOPE_SCHEMA).parquet(*existing_paths)
        if existing_paths
        else create_local_df(spark, [], ENVELOPE_SCHEMA)
    )


def _stage_rejected(rejected_df: DataFrame, quarantine_path: str) -> dict:
    """Stage any rejected rows in a hidden directory. They are sparse, so rebalance first to avoid small files."""
    folder = Folder(rejected_df.sparkSession, quarantine_path)
    run_name = unique_name("run")
    dated_df = rejected_df.hint("rebalance").withColumn(
        "rejected_on", utc_date(F.current_timestamp())
    )
    with folder.draft() as staging_dir:
        dated_df.write.partitionBy("rejected_on").parquet(folder.path_of(staging_dir))
        if not (partition_dirs := folder.subfolders(staging_dir)):
            return {}
        date_partition = partition_dirs[0].removeprefix(f"{staging_dir}/")
        folder.publish(partition_dirs[0], f"{date_partition}/_{run_name}")
    return {QUARANTINE_PROGRESS_KEY: [folder.path, date_partition, run_name]}
