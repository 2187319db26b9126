"""Jobs that publish text lines to a topic, repartition a topic, or migrate it to a newer schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.decoding import decode_framed
from logwharf.operators.encoding import framed_value
from logwharf.operators.records import parse_keyed_lines
from logwharf.registry import SchemaRegistry
from logwharf.schemas import ENVELOPE_SCHEMA
from logwharf.sinks.quarantine import validate_batch
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.topics import Log


def produce_lines(
    lines: DataFrame,
    base_path: str,
    topic: str,
    delimiter: str = ":",
    partitions: int = 5,
) -> TopicLog:
    """Publish ``(line_no, line_text)`` rows in key:value format to a topic, preserving order within each key."""
    target = TopicLog(lines.sparkSession, base_path, topic, partitions)
    now = F.date_trunc("millisecond", F.current_timestamp())
    target.publish(
        parse_keyed_lines(lines, delimiter).withColumn("msg_timestamp", now),
        ["line_no"],
        keep=["line_no"],
    )
    return target


def copy_with_partitions(
    log: Log, topic: str, base_path: str, new_topic: str, partitions: int
) -> TopicLog:
    """Copy a topic's deduplicated records to a topic with a different partition count.

    Order is preserved among records with the same source and target partition.
    """
    target = TopicLog(log.spark, base_path, new_topic, partitions)
    renames = {"msg_offset": "source_offset", "msg_partition": "source_partition"}
    records = (
        log.read_topic(topic)
        .select("msg_key", "msg_value", "msg_timestamp", *renames)
        .distinct()
    )
    target.publish(
        records.withColumnsRenamed(renames),
        list(renames.values()),
        keep=list(renames.values()),
    )
    return target


def migrate_to_latest_schema(
    log: Log,
    topic: str,
    registry: SchemaRegistry,
    path: str,
    quarantine: str | None = None,
) -> None:
    """Re-encode a topic with its latest schema into a new log at ``path``, preserving partitions and offsets."""
    latest_schema = registry.schema(topic)
    decoded = validate_batch(
        decode_framed(log.read_topic(topic), registry, latest_schema), quarantine
    )
    migrated = decoded.withColumn(
        "msg_value",
        framed_value(F.col("record"), latest_schema, registry.schema_id(topic)),
    )
    migrated.select(*ENVELOPE_SCHEMA.names).distinct().write.parquet(path)
