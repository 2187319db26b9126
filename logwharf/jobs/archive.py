"""Copy entire topics into tables named after them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.decoding import decode_topic, framed_to_latest_json
from logwharf.operators.records import (
    select_envelope_columns,
    flatten_with_source_position,
)
from logwharf.registry import SchemaRegistry
from logwharf.schemas import POSITION_COLUMNS, get_table_path
from logwharf.scratch import temporary_folder
from logwharf.sinks.console import write_to_console
from logwharf.sinks.folders import bulk_append, insert, read_inserted
from logwharf.sinks.hudi import HudiTable
from logwharf.sinks.quarantine import validate_batch_eagerly
from logwharf.small_tables import collect_metadata
from logwharf.sources.topics import Log

# Above this many topics, partitioning the log by topic once is cheaper than scanning it per topic.
MAX_SCANS_OF_LOG = 8


def copy_topic(log: Log, topic: str, base_path: str, output: str = "table") -> None:
    """Append a topic's raw records to the table named after it, using a scan and write with no shuffle.

    ``output`` is "table" for Parquet, "hudi", or "console" to print a preview and write nothing.
    """
    records_df = select_envelope_columns(log.read_topic(topic))
    path = get_table_path(base_path, topic)
    if output == "table":
        bulk_append(records_df, path)
    elif output == "hudi":
        HudiTable(log.spark, path, POSITION_COLUMNS, ["msg_timestamp"]).write(
            records_df, "bulk_insert"
        )
    elif output == "console":
        write_to_console(records_df)
    else:
        raise ValueError(f"unknown output {output!r}")


def validate_payloads(
    records: DataFrame, registry: SchemaRegistry, quarantine: str | None = None
) -> None:
    """Validate each framed value against its topic's latest schema; quarantine invalid records if enabled, or fail."""
    validate_batch_eagerly(framed_to_latest_json(records, registry), quarantine)


def land_all_topics(
    log: Log, registry: SchemaRegistry, base_path: str, quarantine: str | None = None
) -> dict[str, str]:
    """Append every topic in the log to its own typed table, and return each topic's table path.

    The entire log is validated first, so a validation failure stops the job before any table is written.
    """
    records_df = log.read_topic()
    topics = sorted(
        topic
        for (topic,) in collect_metadata(
            records_df.select("topic").distinct(), "topics"
        )
    )
    decodable_topics = [
        topic
        for topic, schema_id in registry.latest_ids().items()
        if schema_id in registry.types
    ]
    paths = {
        topic: get_table_path(base_path, topic)
        for topic in topics
        if topic in decodable_topics
    }
    if len(set(paths.values())) < len(paths):
        raise ValueError(f"two of these topics would share a table: {list(paths)}")

    validate_batch_eagerly(
        framed_to_latest_json(records_df, registry, topics), quarantine
    )
    with temporary_folder(log.spark) as staging_path:
        if len(paths) > MAX_SCANS_OF_LOG:
            insert(records_df, staging_path, partition_by="topic")
            records_df = read_inserted(
                log.spark, staging_path, records_df.schema, partition_by="topic"
            )
        for topic, path in paths.items():
            decoded_df = decode_topic(
                records_df.where(F.col("topic") == topic), registry, topic
            )
            bulk_append(flatten_with_source_position(decoded_df), path)
    return paths
