"""Tables with one row per key, maintained by incremental upserts."""

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.operators.joins import look_up
from logwharf.operators.keyed import latest_by_key
from logwharf.sinks.table import (
    COMPACTION_THRESHOLD,
    Commit,
    CommittedTable,
    Progress,
    Table,
)
from logwharf.storage import Folder

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows that share a key.

    With ``totals``, each listed column is aggregated by its function: sum, min or max. Otherwise the row
    with the greatest ``ordering`` is kept; with ``later_batch_wins``, batch order takes precedence.
    A merged row with a null in ``deleted_if_null`` is a tombstone: hidden on read, but kept to supersede late rows.
    """

    keys: list[str]
    ordering: list[str] = field(default_factory=list)
    later_batch_wins: bool = False
    totals: dict[str, str] = field(default_factory=dict)
    deleted_if_null: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key. The merge is associative and commutative, so subsets can be merged first."""
        if self.totals:
            agg_exprs = [
                F.call_function(function, F.col(name)).alias(name)
                for name, function in self.totals.items()
            ]
            return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)
        return latest_by_key(
            df,
            self.keys,
            [_BATCH_COLUMN, *self.ordering] if self.later_batch_wins else self.ordering,
        )


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key.

    Rewriting existing rows for every micro-batch would scale with table size rather than batch size.
    Instead, an upsert adds the batch's merged rows as a new subdirectory of each slice (partition), and readers
    merge those. A slice is compacted once it has more than ``fold_after`` subdirectories, or has had no
    writes for that many commits. With 0, every upsert compacts the slices it wrote to.
    ``slice_by`` may only reference key columns, so that all rows for a key are in the same slice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule,
        slice_by: str | None = None,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, slice_by, asdict(rule))
        self.rule = rule
        self.fold_after = fold_after

    def upsert(self, batch_df: DataFrame, progress: Progress = None) -> None:
        """Merge a batch into the table in one commit. A null key fails the job."""
        self._check_slicing(batch_df)
        keyed_df = batch_df.withColumns(
            {
                key: F.coalesce(key, F.raise_error(f"key {key} is null"))
                for key in self.rule.keys
            }
        )
        if self.rule.later_batch_wins:
            keyed_df = keyed_df.withColumn(
                _BATCH_COLUMN, F.lit(self.commit.version + 1)
            )
        self._swap({}, self.rule.apply(keyed_df), progress)
        self.fold(self.fold_after)

    def read(self) -> DataFrame:
        """Return one row per key. Compacted slices are scanned without a shuffle."""
        uncompacted = self._unfolded()
        df = self._scan(
            {
                label: subdirs
                for label, subdirs in self.commit.folders.items()
                if label not in uncompacted
            }
        )
        if uncompacted:
            df = df.unionByName(self.rule.apply(self._scan(uncompacted)))
        return self._shown(df)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose keys must be unique. If it is small, only matches are shuffled."""
        stored_df = self._scan(self.commit.folders)
        keys = self.rule.keys
        matched_df = look_up(
            stored_df, keys_df.select(*keys), keys, "left_semi"
        ).select(*stored_df.columns)
        return self._shown(self.rule.apply(matched_df))

    def _shown(self, df: DataFrame) -> DataFrame:
        if self.rule.deleted_if_null:
            df = df.where(F.col(self.rule.deleted_if_null).isNotNull())
        return df.drop(_BATCH_COLUMN)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.rule.apply(df)

    def _unfolded(self) -> dict[str, list[str]]:
        return {
            label: subdirs
            for label, subdirs in self.commit.folders.items()
            if len(subdirs) > 1
        }

    def _check_slicing(self, batch_df: DataFrame) -> None:
        """Fail at query analysis, without running a job, if ``slice_by`` references non-key columns."""
        batch_df.groupBy(*self.rule.keys).count().select(self._label())


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open the table at ``path`` as a ``KeyedTable`` if it has a merge rule, otherwise as a ``Table``."""
    rule = Commit.load(Folder(spark, path)).merge_rule
    return KeyedTable(spark, path, MergeRule(**rule)) if rule else Table(spark, path)
