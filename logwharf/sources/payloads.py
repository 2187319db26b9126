"""Payload formats for topic values. Jobs take a format as an argument, so they work with either encoding."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logwharf.functions.avro_types import UnsupportedSchemaError, parse_record
from logwharf.operators.decoding import (
    decode_avro,
    decode_topic,
    framed_to_json,
    framed_to_latest_json,
    value_to_json,
)
from logwharf.operators.nested_avro import decode_nested
from logwharf.registry import read_registry
from logwharf.schemas import PAGEVIEW_AVRO_SCHEMA


@dataclass(frozen=True)
class PlainAvro:
    """Unframed Avro records with a fixed schema."""

    schema_json: str = PAGEVIEW_AVRO_SCHEMA

    def decode(self, records_df: DataFrame, topic: str | None = None) -> DataFrame:
        """Decode values, adding ``record`` and ``reason`` columns. ``topic`` is ignored."""
        try:
            return decode_avro(records_df, self.schema_json)
        except UnsupportedSchemaError:
            return decode_nested(records_df, parse_record(self.schema_json))

    def to_json(self, records_df: DataFrame, topics: Collection[str] = ()) -> DataFrame:
        """Convert values to JSON, adding ``value_json`` and ``reason`` columns."""
        try:
            return value_to_json(decode_avro(records_df, self.schema_json))
        except UnsupportedSchemaError:
            return decode_nested(
                records_df, parse_record(self.schema_json), as_json=True
            )


@dataclass(frozen=True)
class FramedAvro:
    """Avro records framed with the ID of their writer schema in the registry table at ``registry_path``.

    Every call reloads the registry, so a job that decodes batch by batch picks up new schemas immediately.
    With ``as_written``, JSON output uses each record's writer schema, regardless of its topic.
    """

    registry_path: str
    as_written: bool = False

    def decode(
        self, records_df: DataFrame, topic: str, version: int | None = None
    ) -> DataFrame:
        """Add ``schema_id``, ``reason`` and ``record``, using the topic's schema ``version`` (default: latest)."""
        return decode_topic(
            records_df,
            read_registry(records_df.sparkSession, self.registry_path),
            topic,
            version,
        )

    def to_json(self, records_df: DataFrame, topics: Collection[str] = ()) -> DataFrame:
        """Add ``schema_id``, ``reason`` and ``value_json``, using each topic's latest schema unless ``as_written``."""
        registry = read_registry(records_df.sparkSession, self.registry_path)
        if self.as_written:
            return framed_to_json(
                records_df, registry, tombstone=None, keep_nulls=False
            )
        return framed_to_latest_json(records_df, registry, topics)


PayloadFormat = PlainAvro | FramedAvro
