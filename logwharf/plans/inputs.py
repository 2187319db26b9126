"""Captured input tables and scratch output locations for plans."""

from pyspark.sql import DataFrame, SparkSession

from logwharf import schemas
from logwharf.functions.sql_text import quote_literal
from logwharf.registry import SchemaRegistry, read_registry
from logwharf.scratch import new_scratch_path
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.micro_batches import StreamSettings
from logwharf.sources.files import stream_files
from logwharf.sources.payloads import FramedAvro
from logwharf.sources.topics import FileLog
from logwharf.storage import unique_name

PAGEVIEWS_TOPIC = "pageviews"
PLAIN_PAGEVIEWS_TOPIC = "pageviews-plain"
PROFILES_TOPIC = "pageviews-compacted"
CHECKOUTS_TOPIC = "checkouts"

TABLES = {
    "framed_log": schemas.ENVELOPE_SCHEMA,
    "plain_log": schemas.ENVELOPE_SCHEMA,
    "keyed_log": schemas.ENVELOPE_SCHEMA,
    "schema_registry": schemas.REGISTRY_ENTRY_SCHEMA,
    "saved_offsets": schemas.SAVED_OFFSET_SCHEMA,
    "landed_records": schemas.LANDED_RECORD_SCHEMA,
    "pageview_history": schemas.PAGEVIEW_ROW_SCHEMA,
    "text_lines": schemas.TEXT_LINE_SCHEMA,
    "keyed_lines": schemas.NUMBERED_LINE_SCHEMA,
    "delivered_log": schemas.DELIVERED_RECORD_SCHEMA,
    "shop_log": schemas.ENVELOPE_SCHEMA,
    "shop_registry": schemas.REGISTRY_ENTRY_SCHEMA,
}


class InputTables:
    """Reader for a directory that stores each of ``TABLES`` as a ``<name>.parquet`` file or subdirectory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_files(self._spark, self.path(name), TABLES[name])

    def log(self, name: str) -> FileLog:
        return FileLog(self._spark, self.path(name))

    def registry(self) -> SchemaRegistry:
        return read_registry(self._spark, self.path("schema_registry"))

    def framed_avro(self) -> FramedAvro:
        return FramedAvro(self.path("schema_registry"))


class Workspace:
    """Unique paths on shared storage for one run's tables, quarantine and streaming checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self.root = new_scratch_path(spark, label)
        self.base_path = f"{self.root}/tables"
        self.table_path = f"{self.base_path}/{label}"
        self.quarantine = f"{self.root}/quarantine"
        self.until_drained = StreamSettings(f"{self.root}/checkpoint", drain=True)

    def catalog_table(self) -> CatalogTable:
        name = unique_name(self._label)
        return CatalogTable(self._spark, name, f"{self.base_path}/{name}")

    def database(self) -> str:
        """Create a uniquely named database for tables with fixed names, and return its name."""
        name = unique_name(self._label)
        self._spark.sql(
            f"CREATE DATABASE {name} LOCATION {quote_literal(self.base_path)}"
        )
        return name
