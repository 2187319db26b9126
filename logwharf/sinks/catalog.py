"""Parquet, ORC or Iceberg catalog tables that can be queried by name in SQL.

An append and its progress are committed atomically. Iceberg stores progress as a snapshot property. For a plain
(Parquet or ORC) table, each append is staged in a hidden directory, then renamed to the next numbered batch:

    <table>/batch-0000000007/part-*.parquet, _progress.json

This completes the commit for an unpartitioned table. For a partitioned table, the batch stays hidden and its files
are then moved into the partition directories. If the move is interrupted, the next writer completes it.
"""

import json
import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logwharf.functions.sql_text import quote_literal
from logwharf.schemas import evolve_schema
from logwharf.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    overridden,
    partitioned_write_settings,
)
from logwharf.sinks.folders import (
    encode_partition_values,
    decode_partition_values,
    get_storage_schema,
)
from logwharf.sinks.table import Progress, resolve_progress
from logwharf.small_tables import create_local_df
from logwharf.storage import Folder, unique_name

_PROGRESS = "_progress.json"
_SETTLED = "_settled.json"
_RETIRED = "_retired.json"
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"
_SNAPSHOT_PROPERTY = "logwharf-progress"


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table defined by its name, location and provider. Concurrent writers are not supported.

    Parquet and ORC tables are external and default to a warehouse directory named after the table.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    provider: str = "parquet"

    @property
    def folder(self) -> Folder | None:
        """The data directory for a new table, following any redirects from retired locations to their successors."""
        if not self.location and not self._is_plain:
            return None
        folder = Folder(
            self.spark,
            self.location
            or f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name}",
        )
        while folder.exists(_RETIRED):
            folder = Folder(self.spark, folder.read_json(_RETIRED)["successor"])
        return folder

    @property
    def progress(self) -> dict:
        """The latest committed value of each progress entry. Reading it completes any interrupted file moves."""
        if self._is_plain:
            return self._last_batch(self._stored_in())["progress"]
        if not self.exists():
            return {}
        progress_col = F.try_element_at("summary", F.lit(_SNAPSHOT_PROPERTY))
        snapshots_df = self.spark.table(f"{self.name}.snapshots").where(
            progress_col.isNotNull()
        )
        return json.loads(
            snapshots_df.agg(F.max_by(progress_col, "committed_at")).first()[0] or "{}"
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_partitioned(self) -> bool:
        return self.exists() and self._partition_column() is not None

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create the table if it does not exist, picking up any files already in its directory."""
        if not self.exists():
            self._define(schema, partition_by, self.folder)

    def widen(self, schema: StructType) -> None:
        """Evolve the table to accept ``schema``. Existing rows are not rewritten; new columns read as their defaults."""
        table_schema = self.spark.table(self.name).schema
        merged_schema = evolve_schema(table_schema, schema)
        widened_fields = [
            new
            for old, new in zip(table_schema, merged_schema)
            if old.simpleString() != new.simpleString()
        ]
        if widened_fields and self._is_plain:
            # Spark cannot alter column types for these providers, so recreate the external table over the same files.
            partition_by = self._partition_column()
            folder = self._stored_in()
            self._forget()
            self._define(merged_schema, partition_by, folder)
            return
        for field in widened_fields:
            self._run(
                f"ALTER TABLE IDENTIFIER(:name) ALTER `{field.name}` TYPE {field.dataType.simpleString()}"
            )
        if added_fields := merged_schema[len(table_schema) :]:
            self._run(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({_columns_sql(added_fields)})"
            )

    def drop(self) -> None:
        """Remove the table from the catalog. Its files are not deleted, but the next ``create`` will not see them."""
        folder = self._stored_in() if self._is_plain else None
        self._forget()
        if folder and folder.exists(".") and not folder.exists(_RETIRED):
            folder.write_json(_RETIRED, {"successor": _new_table_location(folder)})

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append a batch, matching columns by name, and commit ``progress`` with it."""
        partition_by = self._partition_column()
        df = self._arranged(df, partition_by)
        if not self._is_plain:
            progress_json = json.dumps(
                self.progress | resolve_progress(progress, lambda: df)
            )
            df.writeTo(self.name).option(
                f"snapshot-property.{_SNAPSHOT_PROPERTY}", progress_json
            ).append()
            return
        folder = self._stored_in()
        if folder.exists("_spark_metadata"):
            raise ValueError(
                f"{self.name} is fed by Spark's file sink, which would hide all other files"
            )
        last_batch = self._last_batch(folder)
        with folder.draft() as staging_dir:
            path = folder.path_of(staging_dir)
            with partitioned_write_settings(df.sparkSession), overridden(
                df.sparkSession, PARQUET_TIMESTAMP_SETTINGS
            ):
                df.write.save(path, self.provider, partitionBy=partition_by)
            updates = resolve_progress(
                progress, lambda: self.spark.read.load(path, self.provider, df.schema)
            )
            batch = {
                "version": last_batch["version"] + 1,
                "progress": last_batch["progress"] | updates,
                "noted": updates,
            }
            folder.write_json(f"{staging_dir}/{_PROGRESS}", batch)
            in_place = (
                not partition_by
                and _RECURSIVE_LOOKUP_OPTION
                in self._details().get("storage_properties", {})
            )
            folder.publish(staging_dir, _batch_name(batch["version"], in_place))
        if not in_place:
            self._settle(folder, _batch_name(batch["version"], in_place), partition_by)
        self.spark.catalog.refreshTable(self.name)

    def merge_files(self) -> None:
        """Compact a Parquet or ORC table into a new directory, preserving progress, and retire the old directory.

        This resets ``history``, so replay an ingest's quarantine first.
        """
        if not self._is_plain:
            raise ValueError(
                f"{self.provider} merges the files of {self.name} with a procedure of its own"
            )
        old_folder = self._stored_in()
        partition_by = self._partition_column()
        df = self.read()
        compacted_table = replace(
            self, name=unique_name("merging"), location=_new_table_location(old_folder)
        )
        compacted_table.create(df.schema, partition_by)
        try:
            compacted_table.append(
                df.hint("rebalance", *filter(None, [partition_by])), self.progress
            )
        finally:
            compacted_table._forget()
        schema = self.spark.table(self.name).schema
        self._forget()
        self._define(schema, partition_by, compacted_table.folder)
        old_folder.write_json(_RETIRED, {"successor": compacted_table.location})

    def history(self, progress_ddl: str) -> DataFrame:
        """Return each append's ``version`` and, in ``noted``, its progress entries parsed with ``progress_ddl``."""
        if not self._is_plain:
            raise ValueError(f"the history of {self.name} is in its snapshots")
        folder = self._stored_in()
        schema = f"version int, noted struct<{progress_ddl}>"
        json_rows = [
            (json.dumps(folder.read_json(f"{name}/{_PROGRESS}")),)
            for name in _list_batch_names(folder)
        ]
        return create_local_df(self.spark, json_rows, "text string").select(
            F.inline(F.array(F.from_json("text", schema)))
        )

    def read(self) -> DataFrame:
        """Read all committed rows, restoring their original partition values."""
        self.spark.catalog.refreshTable(self.name)
        return decode_partition_values(
            self.spark.table(self.name), self._partition_column()
        )

    @property
    def _is_plain(self) -> bool:
        """Whether this is a plain Parquet or ORC table, which stores partition values only in directory names."""
        return self.provider in ("parquet", "orc")

    def _define(
        self, schema: StructType, partition_by: str | None, folder: Folder | None
    ) -> None:
        columns_ddl = _columns_sql(
            get_storage_schema(schema, partition_by) if self._is_plain else schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING {self.provider}"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY (`{partition_by}`)")
        elif self._is_plain:
            clauses.append(f"OPTIONS ({_RECURSIVE_LOOKUP_OPTION} 'true')")
        if folder:
            clauses.append(f"LOCATION {quote_literal(folder.path)}")
        self._run(" ".join(clauses))
        if partition_by and self._is_plain and folder.subfolders("."):
            self.spark.catalog.recoverPartitions(self.name)

    def _forget(self) -> None:
        if self._is_plain and self.exists() and self._details()["type"] == "MANAGED":
            raise ValueError(
                f"{self.name} is a managed table, whose files Spark would delete"
            )
        self._run("DROP TABLE IF EXISTS IDENTIFIER(:name)")

    def _last_batch(self, folder: Folder) -> dict:
        """Return the last batch's metadata, first completing its file moves if they were interrupted."""
        if not (batch_names := _list_batch_names(folder)):
            return {"version": 0, "progress": {}}
        if batch_names[-1].startswith("_") and not folder.exists(
            f"{batch_names[-1]}/{_SETTLED}"
        ):
            self._settle(
                folder,
                batch_names[-1],
                self._partition_column() if self.exists() else None,
            )
        return folder.read_json(f"{batch_names[-1]}/{_PROGRESS}")

    def _settle(self, folder: Folder, batch_dir: str, partition_by: str | None) -> None:
        for file in list(folder.files(batch_dir)):
            if file.rpartition("/")[2].startswith("part-"):
                folder.publish(file, file.removeprefix(f"{batch_dir}/"))
        if partition_by and (
            values := [
                unquote(name.partition("=")[2]) for name in folder.subfolders(batch_dir)
            ]
        ):
            literals = [
                (
                    "NULL"
                    if value == "__HIVE_DEFAULT_PARTITION__"
                    else quote_literal(value)
                )
                for value in values
            ]
            partition_specs = " ".join(
                f"PARTITION (`{partition_by}` = {literal})" for literal in literals
            )
            self._run(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}"
            )
        folder.write_json(f"{batch_dir}/{_SETTLED}", {})

    def _stored_in(self) -> Folder:
        return (
            Folder(self.spark, self._details()["location"])
            if self.exists()
            else self.folder
        )

    def _details(self) -> dict:
        return json.loads(
            self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON").collect()[0][
                0
            ]
        )

    def _partition_column(self) -> str | None:
        lines = [
            row.col_name
            for row in self._run("DESCRIBE TABLE IDENTIFIER(:name)").collect()
        ]
        return (
            lines[lines.index("# col_name") + 1]
            if "# Partition Information" in lines
            else None
        )

    def _arranged(self, df: DataFrame, partition_by: str | None) -> DataFrame:
        """Align ``df`` with the table schema and rebalance by partition column, unless already read that way."""
        if self._is_plain:
            df = encode_partition_values(df, partition_by)
        table_schema = self.spark.table(self.name).schema
        if unknown_columns := set(df.columns) - set(table_schema.names):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_columns)}")
        df = df.to(table_schema)
        return (
            df
            if partition_by in (None, "msg_partition")
            else df.hint("rebalance", partition_by)
        )

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name})


def _new_table_location(folder: Folder) -> str:
    return unique_name(re.sub(r"_[0-9a-f]{16}$", "", folder.path))


def _batch_name(version: int, in_place: bool) -> str:
    return f"batch-{version:010d}" if in_place else f"_batches/{version:010d}"


def _list_batch_names(folder: Folder) -> list[str]:
    in_place = folder.exists(_batch_name(1, in_place=True))
    last_version = folder.last_in_series(lambda version: _batch_name(version, in_place))
    return [_batch_name(version + 1, in_place) for version in range(last_version)]


def _columns_sql(schema: StructType) -> str:
    return ", ".join(map(_column_sql, schema))


def _column_sql(field: StructField) -> str:
    default = field.metadata.get("CURRENT_DEFAULT")
    return f"`{field.name}` {field.dataType.simpleString()}" + (
        f" DEFAULT {default}" if default else ""
    )
