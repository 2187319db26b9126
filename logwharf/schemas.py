"""Record schemas and naming conventions shared by all jobs."""

import json
import re

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

TOPIC_PARTITION_COLUMNS = ["topic", "msg_partition"]
POSITION_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "msg_offset"]

# Added by validating operators: null for a valid row, otherwise the rejection reason.
REASON_COLUMN = "reason"


def _build_envelope_schema(payload_type: str) -> StructType:
    return (
        StructType()
        .add("msg_key", payload_type)
        .add("msg_value", payload_type)
        .add("topic", "string")
        .add("msg_partition", "integer")
        .add("msg_offset", "long")
        .add("msg_timestamp", "timestamp")
        .add("msg_timestamp_type", "integer")
    )


ENVELOPE_SCHEMA = _build_envelope_schema("binary")
LANDED_RECORD_SCHEMA = _build_envelope_schema("string")
DELIVERED_RECORD_SCHEMA = (
    _build_envelope_schema("binary")
    .add("arrived_at", "timestamp")
    .add("delivery_no", "long")
)
PAGEVIEW_ROW_SCHEMA = (
    StructType()
    .add("viewtime", "long")
    .add("userid", "string")
    .add("pageid", "string")
    .add("ts", "timestamp")
)
TEXT_LINE_SCHEMA = (
    StructType().add("received_at", "timestamp").add("line_text", "string")
)
NUMBERED_LINE_SCHEMA = StructType().add("line_no", "long").add("line_text", "string")
REGISTRY_ENTRY_SCHEMA = (
    StructType()
    .add("schema_id", "integer")
    .add("subject", "string")
    .add("schema_version", "integer")
    .add("schema_json", "string")
)
SAVED_OFFSET_SCHEMA = (
    StructType()
    .add("consumer_group", "string")
    .add("topic", "string")
    .add("msg_partition", "integer")
    .add("next_offset", "long")
)

# The Avro schema of an unframed pageview. viewtime is a plain number, not a timestamp.
PAGEVIEW_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Pageview",
        "fields": [
            {"name": "viewtime", "type": "long"},
            {"name": "userid", "type": "string"},
            {"name": "pageid", "type": "string"},
        ],
    }
)

# The pageview topics and their initial partition counts.
DECLARED_TOPICS = {
    "pageviews": 5,
    "pageviews-count": 3,
    "pageviews-processed": 5,
    "pageviews-compacted": 5,
}

VALUE_SUBJECT_SUFFIX = "-value"

# (from, to) type pairs that Spark's Parquet reader can widen on read.
_ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, appending new columns. Type changes must be compatible with existing files."""
    fields = {field.name: field for field in existing.toNullable()}
    for field in incoming.toNullable():
        merged_field = fields.setdefault(field.name, field)
        merged_field.dataType = _widen_type(
            merged_field.dataType, field.dataType, field.name
        )
    return StructType(list(fields.values()))


def _widen_type(existing: DataType, incoming: DataType, column_name: str) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            return evolve_schema(existing, incoming)
        case ArrayType(), ArrayType():
            return ArrayType(
                _widen_type(existing.elementType, incoming.elementType, column_name)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _widen_type(existing.valueType, incoming.valueType, column_name),
            )
    old_type = existing.simpleString()
    new_type = incoming.simpleString()
    if (old_type, new_type) in _ALLOWED_TYPE_WIDENINGS:
        return incoming
    if old_type != new_type and (new_type, old_type) not in _ALLOWED_TYPE_WIDENINGS:
        raise TypeError(
            f"column {column_name} is stored as {old_type} and cannot take {new_type}"
        )
    return existing


def get_value_subject(topic: str) -> str:
    """Return the schema registry subject for a topic's value schemas."""
    return topic + VALUE_SUBJECT_SUFFIX


def get_consumer_group(topic: str) -> str:
    """Return the consumer group under which a topic's incremental ingest commits its offsets."""
    return f"ingest-{topic}"


def get_table_name(topic: str) -> str:
    """Return a topic's target table name. Topic names can come from data, so they are validated for use in paths."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", topic) or topic in (".", ".."):
        raise ValueError(f"{topic!r} is not a legal topic name")
    return topic.replace("-", "_")


def get_table_path(base_path: str, topic: str) -> str:
    """Return the path of a topic's table under ``base_path``."""
    return f"{base_path.rstrip('/')}/{get_table_name(topic)}"
