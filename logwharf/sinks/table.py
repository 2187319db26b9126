"""Parquet tables with atomic commits.

Vanilla Spark can neither replace part of a Parquet folder atomically nor commit offsets together with rows. So
each change is an ordinary Spark write to a new subfolder, followed by a small JSON commit file that lists the
active subfolders and the job's progress. A crash before that file is written leaves the table unchanged.

    <table>/_commits/0000000007.json
    <table>/_data/<write>/_slice=<partition value>/part-*.parquet

Rows are partitioned by a SQL expression (``slice_by``), and a change rewrites only the affected partitions.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwharf.schemas import evolve_schema
from logwharf.session import PARQUET_TIMESTAMP_SETTINGS, overridden
from logwharf.sinks.folders import write_partitioned
from logwharf.small_tables import collect_metadata, create_local_df
from logwharf.storage import Folder, unique_name

# A table's subfolders, keyed by partition value.
PartitionSubfolders = Mapping[str, Collection[str]]

# Progress entries to save with a commit, or a function that computes them from the written rows.
Progress = Mapping | Callable[[DataFrame], Mapping] | None

# A partition is compacted once it has more than this many subfolders, or has had no writes for this many commits.
COMPACTION_THRESHOLD = 16

_PARTITION_COLUMN = "_slice"


def resolve_progress(progress: Progress, read_written: Callable[[], DataFrame]) -> dict:
    """Resolve ``progress`` to a dict. ``read_written`` is only called if ``progress`` is a function."""
    return dict((progress(read_written()) if callable(progress) else progress) or {})


def by_day(column: str) -> str:
    """Return a partition expression for a timestamp's UTC date, so that recent rows land in few partitions."""
    return f"date_from_unix_date(int(floor(unix_seconds(`{column}`) / 86400)))"


def partition_by_offset_range(bits: int = 24) -> str:
    """Return a partition expression for ranges of ``2 ** bits`` offsets, so that recent rows land in few partitions."""
    return f"shiftright(msg_offset, {bits})"


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``folders`` lists each partition's subfolders, oldest first. ``progress`` holds the latest value of every
    progress entry ever saved, and ``noted`` holds only the entries saved with this commit.
    """

    version: int = 0
    slice_by: str | None = None
    merge_rule: dict | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    noted: dict = field(default_factory=dict)

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> "Commit":
        """Load a commit of the table in ``folder``, by default the latest. Version 0 means no table exists yet."""
        version = (
            folder.last_in_series(_commit_file_name) if version is None else version
        )
        return (
            cls(**folder.read_json(_commit_file_name(version)))
            if version > 0
            else cls()
        )


class CommittedTable:
    """A snapshot of a table at the time it was opened, plus the changes made through this object.

    A table supports one writer at a time; a second one fails with ``ConcurrentWriteError``. The partition
    expression ``slice_by`` only applies to a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: str | None = None,
        merge_rule: dict | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        latest_commit = Commit.load(self.folder)
        self.commit = (
            latest_commit if latest_commit.version else Commit(0, slice_by, merge_rule)
        )
        if self.commit.merge_rule != merge_rule:
            raise ValueError(
                f"the table at {path} has the merge rule {self.commit.merge_rule}"
            )

    @property
    def progress(self) -> dict:
        """The latest value of every committed progress entry."""
        return self.commit.progress

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commit.version > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._scan(self.commit.folders)

    def consolidate(self, folders: PartitionSubfolders) -> None:
        """Compact the given subfolders into one per partition, without changing what ``read`` returns."""
        if folders:
            merged_df = self._combined(self._scan(folders))
            self._swap(
                folders,
                merged_df if self.commit.slice_by else merged_df.hint("rebalance"),
            )

    def fold(self, threshold: int = COMPACTION_THRESHOLD) -> None:
        """Compact eligible partitions to limit the subfolder count and commit file size as changes accumulate."""
        fragmented = {
            partition: names
            for partition, names in self.commit.folders.items()
            if len(names) > 1
        }
        to_compact = {
            partition: self._due_for_folding(names, threshold)
            for partition, names in fragmented.items()
        }
        self.consolidate(
            {partition: names for partition, names in to_compact.items() if names}
        )

    def history(self, progress_ddl: str) -> DataFrame:
        """Return each commit's ``version`` and its ``noted`` progress entries, as declared in ``progress_ddl``."""
        schema = f"version int, noted struct<{progress_ddl}>"
        if not self.exists():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).json(
            self.folder.path_of("_commits/*.json")
        )

    def stale_folders(self, keep_commits: int = 0) -> list[str]:
        """List subfolders not used by the latest commit, the ``keep_commits`` before it, or an in-progress write.

        The library never deletes stored data itself; a retention job can safely remove these paths.
        """
        oldest_retained = Commit.load(self.folder, self.commit.version - keep_commits)
        in_use = {name for names in oldest_retained.folders.values() for name in names}
        write_dirs = [
            name
            for name in self.folder.subfolders("_data")
            if get_commit_version(name) <= oldest_retained.version
        ]
        candidates = [
            name
            for write_dir in write_dirs
            for name in self.folder.subfolders(write_dir)
        ]
        return [self.folder.path_of(name) for name in candidates if name not in in_use]

    def _combined(self, df: DataFrame) -> DataFrame:
        """Merge rows read from several subfolders of a partition. By default they are returned unchanged."""
        return df

    def _due_for_folding(self, names: list[str], threshold: int) -> list[str]:
        """Select the subfolders of one partition to compact.

        In an active partition, an old subfolder is skipped while it is over four times the size of all newer
        ones combined. So each row is rewritten a logarithmic number of times, however large the partition grows.
        """
        if (
            self.commit.slice_by
            and get_commit_version(names[-1]) <= self.commit.version - threshold
            or not threshold
        ):
            return names
        if len(names) <= threshold:
            return []
        sizes = [self.folder.files_and_bytes(name)[1] for name in names]
        start = 0
        while start < len(names) - 2 and sizes[start] > 4 * sum(sizes[start + 1 :]):
            start += 1
        return names[start:]

    def _label(self) -> Column:
        return F.expr(f"coalesce(string({self.commit.slice_by or 0}), '~null')").alias(
            _PARTITION_COLUMN
        )

    def _scan(
        self, folders: PartitionSubfolders, schema: StructType | None = None
    ) -> DataFrame:
        if schema is None and not self.exists():
            raise FileNotFoundError(
                f"no table has been committed at {self.folder.path}"
            )
        schema = schema or StructType.fromJson(self.commit.schema)
        paths = [
            self.folder.path_of(name) for names in folders.values() for name in names
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _swap(
        self, old_folders: PartitionSubfolders, df: DataFrame, progress: Progress = None
    ) -> None:
        """Write ``df`` and commit it in place of ``old_folders``."""
        version = self.commit.version + 1
        schema = evolve_schema(
            StructType.fromJson(self.commit.schema or {"fields": []}), df.schema
        )
        new_folders = self._write(df, version)
        progress_updates = resolve_progress(
            progress, lambda: self._scan(new_folders, schema)
        )
        folders = {}
        for partition in {**self.commit.folders, **new_folders}:
            retained = [
                name
                for name in self.commit.folders.get(partition, [])
                if name not in old_folders.get(partition, ())
            ]
            if names := retained + new_folders.get(partition, []):
                folders[partition] = names
        commit = replace(
            self.commit,
            version=version,
            schema=schema.jsonValue(),
            folders=folders,
            progress=self.progress | progress_updates,
            noted=progress_updates,
        )
        self.folder.write_json(_commit_file_name(version), asdict(commit))
        self.commit = commit

    def _write(self, df: DataFrame, version: int) -> dict[str, list[str]]:
        """Write one subfolder per partition. An unpartitioned table is written without a shuffle."""
        write_dir = unique_name(f"_data/{version:010d}")
        prefix = f"/{_PARTITION_COLUMN}="
        output_df = df.withColumn(_PARTITION_COLUMN, self._label())
        with overridden(df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            if self.commit.slice_by:
                write_partitioned(
                    output_df, self.folder.path_of(write_dir), _PARTITION_COLUMN
                )
            else:
                output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                    self.folder.path_of(write_dir)
                )
        return {
            unquote(name.partition(prefix)[2]): [name]
            for name in self.folder.subfolders(write_dir)
            if prefix in name
        }


class Table(CommittedTable):
    """A committed table that stores rows as given, without merging or deduplication."""

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append rows without rewriting existing data. New columns are added to the table's schema."""
        self._swap({}, df, progress)

    def overwrite(self, df: DataFrame, progress: Progress = None) -> None:
        """Replace all rows. ``df`` may be derived from this table's ``read``."""
        self._swap(self.commit.folders, df, progress)

    def with_label(self, df: DataFrame) -> DataFrame:
        """Add a ``label`` column with each row's partition value, which is never null."""
        return df.withColumn("label", self._label())

    def read_except(self, excluded: Collection[str]) -> DataFrame:
        """Read all partitions except those whose values are in ``excluded``."""
        return self._scan(
            {
                partition: names
                for partition, names in self.commit.folders.items()
                if partition not in excluded
            }
        )

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        extra_partitions: Collection[str] = (),
    ) -> None:
        """Rewrite the partitions that the rows of ``affected_df`` map to, applying ``transform`` to their stored rows.

        ``extra_partitions`` lists additional partitions to rewrite that the caller has already identified.
        """
        partitions = [
            value
            for (value,) in collect_metadata(
                affected_df.select(self._label()).distinct(), "slices"
            )
        ]
        affected_folders = {
            value: self.commit.folders.get(value, [])
            for value in [*extra_partitions, *partitions]
        }
        if affected_folders:
            self._swap(affected_folders, transform(self._scan(affected_folders)))


def get_commit_version(subfolder: str) -> int:
    """Return the version of the commit that a subfolder was written for."""
    return int(subfolder.split("/")[1].partition("_")[0])


def _commit_file_name(version: int) -> str:
    return f"_commits/{version:010d}.json"
