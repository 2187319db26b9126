"""Hudi copy-on-write tables. Requires the Hudi connector on the classpath."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.sinks.table import Progress, resolve_progress
from logwharf.storage import Folder, unique_name

# Hudi requires the Kryo serializer, which must be configured before the session starts.
HUDI_SETTINGS = {"spark.serializer": "org.apache.spark.serializer.KryoSerializer"}

_ORDERING, _WRITE_ID = "_ordering", "_write_id"


@dataclass(frozen=True)
class HudiTable:
    """A Hudi table named after its directory, and synced to the metastore under that name if ``database`` is set.

    Of bulk_insert, insert and upsert, only upsert deduplicates by key. Progress goes to a write-ahead log, and rows
    are tagged with their log entry's ID. An entry is committed once its ``.done`` marker or tagged rows exist.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    ordering: Sequence[str]
    partition_by: str | None = None
    database: str | None = None

    def __post_init__(self):
        for key, value in HUDI_SETTINGS.items():
            if self.spark.sparkContext.getConf().get(key) != value:
                raise ValueError(
                    f"Hudi needs a session that was started with {key}={value}"
                )

    @property
    def progress(self) -> dict:
        """The latest committed value of each progress entry."""
        folder = Folder(self.spark, self.path)
        if not (last_version := folder.last_in_series(_progress_file_name)):
            return {}
        log_entry = folder.read_json(_progress_file_name(last_version))
        is_committed = folder.exists(
            f"{_progress_file_name(last_version)}.done"
        ) or self._has_rows_of(log_entry["id"])
        return (
            log_entry["before"] | log_entry["noted"]
            if is_committed
            else log_entry["before"]
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists(".hoodie")

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, "hudi")

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        self._write_noted(df, "insert", progress)

    def upsert(self, df: DataFrame, progress: Progress = None) -> None:
        self._write_noted(df, "upsert", progress)

    def write(self, df: DataFrame, operation: str) -> None:
        """Write a batch. Hudi takes one precombine field, so multiple ``ordering`` columns become one sort key."""
        if len(self.ordering) > 1:
            df = df.withColumn(_ORDERING, build_sort_key(df, self.ordering))
        df.write.save(format="hudi", mode="append", **self._options(operation))

    def _write_noted(self, df: DataFrame, operation: str, progress: Progress) -> None:
        folder = Folder(self.spark, self.path)
        file_name = _progress_file_name(folder.last_in_series(_progress_file_name) + 1)
        log_entry = {
            "id": unique_name("write"),
            "before": self.progress,
            "noted": resolve_progress(progress, lambda: df),
        }
        folder.write_json(file_name, log_entry)
        self.write(df.withColumn(_WRITE_ID, F.lit(log_entry["id"])), operation)
        folder.write_json(f"{file_name}.done", {})

    def _has_rows_of(self, write_id: str) -> bool:
        if not self.exists() or _WRITE_ID not in (df := self.read()).columns:
            return False
        return not df.where(F.col(_WRITE_ID) == write_id).isEmpty()

    def _options(self, operation: str) -> dict[str, str]:
        table_name = self.path.rstrip("/").rpartition("/")[2]
        return {
            "path": self.path,
            "hoodie.table.name": table_name,
            "hoodie.datasource.write.table.type": "COPY_ON_WRITE",
            "hoodie.datasource.write.operation": operation,
            "hoodie.datasource.write.recordkey.field": ",".join(self.keys),
            "hoodie.datasource.write.precombine.field": (
                _ORDERING if len(self.ordering) > 1 else self.ordering[0]
            ),
            "hoodie.datasource.write.partitionpath.field": self.partition_by or "",
            "hoodie.merge.allow.duplicate.on.inserts": "true",
            "hoodie.datasource.hive_sync.enable": "true" if self.database else "false",
            "hoodie.datasource.hive_sync.database": self.database or "default",
            "hoodie.datasource.hive_sync.mode": "hms",
            "hoodie.datasource.hive_sync.table": table_name,
        }


def build_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Encode integer, timestamp, date, string or binary ``columns`` as one order-preserving string, nulls first."""
    dtypes, parts = dict(df.dtypes), []
    int_conversions = {
        "timestamp": "unix_micros",
        "date": "unix_date",
        "bigint": "bigint",
        "int": "bigint",
    }
    for name in columns:
        if dtypes[name] in int_conversions:
            # Flip the sign bit so that negative numbers sort first when hex-encoded.
            hex_sql = f"lpad(hex({int_conversions[dtypes[name]]}(`{name}`) ^ shiftleft(1L, 63)), 16, '0')"
        elif dtypes[name] in ("string", "binary"):
            hex_sql = f"hex(`{name}`)"
        else:
            raise TypeError(
                f"cannot order a Hudi table by {name}, which is a {dtypes[name]}"
            )
        parts.append(f"coalesce(concat('+', {hex_sql}), '')")
    return F.expr(f"concat_ws(' ', {', '.join(parts)})")


def _progress_file_name(number: int) -> str:
    return f".progress/{number:010d}.json"
