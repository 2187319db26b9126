"""Schema registry backed by a table with one row per subject and version."""

from collections.abc import Collection, Iterable
from contextlib import suppress
from functools import cached_property

from pyspark.sql import SparkSession

from logwharf.functions.avro_schema import RecordSchema
from logwharf.functions.avro_types import AvroType, UnsupportedSchemaError, parse_record
from logwharf.schemas import (
    REGISTRY_ENTRY_SCHEMA,
    VALUE_SUBJECT_SUFFIX,
    get_value_subject,
)
from logwharf.small_tables import collect_metadata


class SchemaRegistry:
    """A point-in-time snapshot of the schema registry.

    ``texts`` maps schema IDs to JSON, and ``versions`` maps each topic's versions to schema IDs. ``writers`` holds the
    flat schemas, which have a faster decoder and an encoder; ``not_flat`` records why each other schema is not flat.
    """

    def __init__(self, rows: Iterable[tuple[int, str, int, str]]):
        self.texts: dict[int, str] = {}
        self.writers: dict[int, RecordSchema] = {}
        self.not_flat: dict[int, str] = {}
        self.versions: dict[str, dict[int, int]] = {}
        for schema_id, subject, version, schema_json in sorted(rows):
            self.texts[schema_id] = schema_json
            if subject.endswith(VALUE_SUBJECT_SUFFIX):
                self.versions.setdefault(
                    subject.removesuffix(VALUE_SUBJECT_SUFFIX), {}
                )[version] = schema_id
            try:
                self.writers[schema_id] = RecordSchema.parse(schema_json)
            except UnsupportedSchemaError as error:
                self.not_flat[schema_id] = str(error)

    @property
    def ids(self) -> list[int]:
        """All registered schema IDs across all subjects."""
        return list(self.texts)

    @cached_property
    def types(self) -> dict[int, AvroType]:
        """Parsed schemas by ID. Skips unsupported ones so they cannot fail other teams' jobs on a shared registry."""
        parsed_schemas = {}
        for schema_id, schema_json in self.texts.items():
            with suppress(UnsupportedSchemaError):
                parsed_schemas[schema_id] = parse_record(schema_json)
        return parsed_schemas

    def is_flat(self, topics: Collection[str] = ()) -> bool:
        """Return whether every schema version of ``topics`` (default: all topics) is flat."""
        return all(
            self.not_flat.keys().isdisjoint(self.versions[topic].values())
            for topic in self.latest_ids(topics)
        )

    def latest_ids(self, topics: Collection[str] = ()) -> dict[str, int]:
        """Return the latest schema ID for each registered topic in ``topics`` (default: all topics)."""
        return {
            topic: self.schema_id(topic)
            for topic in topics or self.versions
            if topic in self.versions
        }

    def latest_version(self, topic: str) -> int:
        """Return the highest version registered under the topic's subject."""
        if topic not in self.versions:
            raise LookupError(f"subject {get_value_subject(topic)!r} is not registered")
        return max(self.versions[topic])

    def schema_id(self, topic: str, version: int | None = None) -> int:
        """Return the topic's schema ID for ``version`` (default: latest)."""
        version = self.latest_version(topic) if version is None else version
        if version not in self.versions.get(topic, {}):
            raise LookupError(
                f"subject {get_value_subject(topic)!r} has no version {version}"
            )
        return self.versions[topic][version]

    def schema(self, topic: str, version: int | None = None) -> RecordSchema:
        """Return the topic's schema for ``version`` (default: latest)."""
        schema_id = self.schema_id(topic, version)
        if schema_id in self.not_flat:
            raise UnsupportedSchemaError(
                f"schema {schema_id}: {self.not_flat[schema_id]}"
            )
        return self.writers[schema_id]

    def latest_schemas(self, topics: Collection[str] = ()) -> dict[str, RecordSchema]:
        """Return the latest schema, if flat, for each registered topic in ``topics`` (default: all topics)."""
        latest_ids = self.latest_ids(topics)
        return {
            topic: self.writers[schema_id]
            for topic, schema_id in latest_ids.items()
            if schema_id in self.writers
        }


def read_registry(spark: SparkSession, path: str) -> SchemaRegistry:
    """Load the registry table once to avoid per-record lookups."""
    return SchemaRegistry(
        collect_metadata(
            spark.read.schema(REGISTRY_ENTRY_SCHEMA).parquet(path), "schemas"
        )
    )
