"""Per-topic reports on writer schema usage and reader schema compatibility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.frames import frame_schema_id
from logwharf.functions.times import utc_date
from logwharf.operators.decoding import with_readable_as
from logwharf.operators.offsets import count_distinct_offsets, build_offset_bitmaps
from logwharf.registry import SchemaRegistry
from logwharf.schemas import POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS
from logwharf.small_tables import create_local_df


def compute_schema_version_usage(
    records: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Count records and bytes per topic, UTC day and schema id. Only frame headers are parsed."""
    headers = records.select(
        *POSITION_COLUMNS,
        utc_date(F.col("msg_timestamp")).alias("record_date"),
        frame_schema_id("msg_value").alias("schema_id"),
        F.octet_length("msg_value").alias("value_bytes"),
    )
    usage = (
        headers.where("schema_id IS NOT NULL")
        .distinct()
        .groupBy("topic", "record_date", "schema_id")
        .agg(F.count("*").alias("records"), F.sum("value_bytes").alias("value_bytes"))
    )
    latest_versions = {
        (topic, schema_id): version
        for topic, versions in registry.versions.items()
        for version, schema_id in sorted(versions.items())
    }
    rows = [(*key, version) for key, version in latest_versions.items()]
    version_lookup = create_local_df(
        records.sparkSession, rows, "topic string, schema_id int, schema_version int"
    )
    return (
        usage.join(version_lookup, ["topic", "schema_id"], "left")
        .withColumn("registered", F.col("schema_id").isin(registry.ids))
        .select(
            "topic",
            "record_date",
            "schema_id",
            "schema_version",
            "registered",
            "records",
            "value_bytes",
        )
    )


def compute_reader_compatibility(
    records: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Count how many of a topic's well-formed records each of its schema versions can read.

    Among readable records, ``defaulted`` counts those missing a reader field and ``lossy`` those with a
    field the reader drops. Records are decoded once and aggregated before the join with reader schemas.
    """
    group_keys = ["topic", "schema_id", "readable_as"]
    well_formed = with_readable_as(records, registry).where("readable_as IS NOT NULL")
    bitmaps = build_offset_bitmaps(
        well_formed, [*TOPIC_PARTITION_COLUMNS, "schema_id", "readable_as"]
    )
    record_counts = bitmaps.groupBy(*group_keys).agg(
        count_distinct_offsets().alias("records")
    )

    rows = []
    for topic, versions in registry.versions.items():
        for version, reader_id in versions.items():
            if reader_id in registry.writers:
                rows.append(
                    (
                        topic,
                        version,
                        reader_id,
                        *_find_mismatched_writer_ids(registry, reader_id),
                    )
                )
    schema = "topic string, schema_version int, reader_id int, narrower array<int>, wider array<int>"
    joined = record_counts.join(
        create_local_df(records.sparkSession, rows, schema), "topic"
    )

    is_readable = F.array_contains("readable_as", F.col("reader_id")).eqNullSafe(True)
    writer_id = F.col("schema_id")
    outcomes = {
        "readable": is_readable,
        "unreadable": ~is_readable,
        "defaulted": is_readable & F.array_contains("narrower", writer_id),
        "lossy": is_readable & F.array_contains("wider", writer_id),
    }
    return joined.groupBy("topic", "schema_version").agg(
        *[
            F.sum(F.when(condition, F.col("records")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ]
    )


def _find_mismatched_writer_ids(
    registry: SchemaRegistry, reader_id: int
) -> tuple[list[int], list[int]]:
    """Return the ids of writer schemas missing a reader field, and of those with a field the reader lacks."""
    narrower_ids, wider_ids = [], []
    for writer_id, writer in registry.writers.items():
        source_fields = {
            writer.source_of(field) for field in registry.writers[reader_id].fields
        }
        if None in source_fields:
            narrower_ids.append(writer_id)
        if not source_fields.issuperset(writer.fields):
            wider_ids.append(writer_id)
    return narrower_ids, wider_ids
