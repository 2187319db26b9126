"""Decode the Avro values of topic records in batch or streaming queries, without a shuffle.

Decoders keep every input row and add a ``reason`` to invalid ones. ``sinks.quarantine.validate_batch`` then
fails the job or quarantines those rows. A null value is a tombstone: it has no record and no reason.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.avro_resolution import SchemaResolution
from logwharf.functions.avro_schema import RecordSchema
from logwharf.functions.avro_types import parse_record
from logwharf.functions.frames import (
    HEADER_BYTES,
    frame_body,
    frame_error_reason,
    frame_schema_id,
)
from logwharf.functions.sql_text import case_when, is_in
from logwharf.operators.nested_avro import ReaderSpec, decode_nested_frames
from logwharf.registry import SchemaRegistry
from logwharf.schemas import REASON_COLUMN


def parse_frames(records: DataFrame) -> DataFrame:
    """Add each frame's ``schema_id`` and undecoded ``body``. Neither is validated against the registry."""
    return _with_header(records).withColumn("body", frame_body("msg_value"))


def decode_avro(records: DataFrame, schema_json: str) -> DataFrame:
    """Decode unframed values into a ``record`` column using a fixed schema.

    Trailing bytes make a value invalid. Otherwise the leading zeros of a framed value sent by mistake would
    decode as a blank record.
    """
    schema = RecordSchema.parse(schema_json)
    resolution = SchemaResolution({0: schema}, [schema])
    is_valid = f"_whole AND {resolution.resolves(schema)}"
    columns = {
        "record": f"IF({is_valid}, {resolution.as_read(schema)}, NULL)",
        REASON_COLUMN: f"IF(msg_value IS NULL OR {is_valid}, NULL, 'bad_body')",
    }
    with_schema_id = records.withColumn(
        "schema_id", F.expr("IF(msg_value IS NULL, NULL, 0)")
    )
    return _with_default_metadata(
        _decode_bodies(with_schema_id, resolution, 0, columns).drop("schema_id"), schema
    )


def decode_framed(
    records: DataFrame, registry: SchemaRegistry, reader: RecordSchema
) -> DataFrame:
    """Add each frame's ``schema_id`` and its ``record``, resolved from the writer schema to ``reader``."""
    resolution = SchemaResolution(registry.writers, [reader])
    decoded_df = _decode_frames(
        records,
        registry,
        resolution,
        resolution.resolves(reader),
        record=resolution.as_read(reader),
    )
    return _with_default_metadata(decoded_df, reader)


def decode_topic(
    records: DataFrame, registry: SchemaRegistry, topic: str, version: int | None = None
) -> DataFrame:
    """Decode frames to a schema version of ``topic`` (latest by default). Supports flat and nested schemas."""
    reader_id = registry.schema_id(topic, version)
    if registry.is_flat([topic]):
        return decode_framed(records, registry, registry.writers[reader_id])
    reader_spec = ReaderSpec(
        parse_record(registry.texts[reader_id]), list(registry.types)
    )
    return decode_nested_frames(records, registry, [reader_spec])


def framed_to_latest_json(
    records: DataFrame, registry: SchemaRegistry, topics: Collection[str] = ()
) -> DataFrame:
    """Add ``schema_id`` and ``value_json``, resolving each record to its topic's latest schema.

    All topics are decoded in a single pass. Null fields are omitted. Pass the ``topics`` present in the input
    to keep the other subjects of a large registry out of the query plan.
    """
    if not registry.is_flat(topics):
        reader_specs = [
            ReaderSpec(
                registry.types[latest_id], list(registry.types), is_in("topic", [topic])
            )
            for topic, latest_id in registry.latest_ids(topics).items()
            if latest_id in registry.types
        ]
        return decode_nested_frames(records, registry, reader_specs, as_json=True)
    readers = _build_schema_conditions("topic", registry.latest_schemas(topics))
    resolution = SchemaResolution(registry.writers, readers)
    is_compatible = case_when(
        [
            (condition, resolution.resolves(reader))
            for reader, condition in readers.items()
        ],
        "false",
    )
    json_cases = [
        (condition, _to_json_sql(resolution.as_read(reader), keep_nulls=False))
        for reader, condition in readers.items()
    ]
    return _decode_frames(
        records,
        registry,
        resolution,
        is_compatible,
        value_json=case_when(json_cases, "string(NULL)"),
    )


def framed_to_json(
    records: DataFrame,
    registry: SchemaRegistry,
    tombstone: str | None = "",
    keep_nulls: bool = True,
) -> DataFrame:
    """Add ``schema_id`` and ``value_json`` using each record's writer schema. Null fields are kept by default."""
    if registry.types.keys() - registry.writers.keys():
        reader_specs = [
            ReaderSpec(writer, [writer_id])
            for writer_id, writer in registry.types.items()
        ]
        json_df = decode_nested_frames(
            records, registry, reader_specs, as_json=True, keep_nulls=keep_nulls
        )
    else:
        writers = _build_schema_conditions("schema_id", registry.writers)
        resolution = SchemaResolution(registry.writers, writers)
        json_cases = [
            (condition, _to_json_sql(resolution.as_written(writer), keep_nulls))
            for writer, condition in writers.items()
        ]
        json_df = _decode_frames(
            records,
            registry,
            resolution,
            "true",
            value_json=case_when(json_cases, "string(NULL)"),
        )
    return json_df.withColumn(
        "value_json", F.nvl2("msg_value", "value_json", F.lit(tombstone))
    )


def with_readable_as(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add ``schema_id`` and ``readable_as``, an array of the topic's schema ids with null for incompatible ones."""
    resolution = SchemaResolution(registry.writers, registry.writers.values())
    cases = []
    for topic, versions in registry.versions.items():
        reader_ids = sorted(registry.writers.keys() & versions.values())
        id_exprs = [
            f"IF({resolution.resolves(registry.writers[reader_id])}, {reader_id}, NULL)"
            for reader_id in reader_ids
        ]
        cases.append((is_in("topic", [topic]), f"array({', '.join(id_exprs)})"))
    return _decode_frames(
        records,
        registry,
        resolution,
        "true",
        readable_as=case_when(cases, "array(int(NULL))"),
    )


def decode_mixed_framing(
    records: DataFrame, registry: SchemaRegistry, schema_json: str
) -> DataFrame:
    """Add ``record`` and ``framing`` (plain, framed, tombstone or broken) for a mix of plain and framed values.

    A value that decodes as a complete plain record is treated as plain, even if it is also a valid frame. Only
    the remaining values fall back to framed decoding.
    """
    plain_df = decode_avro(records, schema_json).withColumnRenamed("record", "_plain")
    fallback_df = plain_df.withColumns(
        {
            "_given": F.col("msg_value"),
            "msg_value": F.expr("nvl2(_plain, NULL, msg_value)"),
        }
    )
    decoded_df = decode_framed(
        fallback_df, registry, RecordSchema.parse(schema_json)
    ).withColumn("msg_value", F.col("_given"))
    framing = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(F.col("_plain").isNotNull(), "plain")
        .when(F.col(REASON_COLUMN).isNull(), "framed")
        .otherwise("broken")
    )
    classified_df = decoded_df.withColumns(
        {"framing": framing, "record": F.coalesce("_plain", "record")}
    )
    return classified_df.drop("_plain", "_given", "schema_id", REASON_COLUMN)


def value_to_json(
    decoded_df: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Replace ``record`` with ``value_json``, compact JSON of all or selected fields with nulls omitted."""
    record = F.col("record")
    if fields is not None:
        record = F.when(
            record.isNotNull(), F.struct(*[record[name].alias(name) for name in fields])
        )
    return decoded_df.withColumn(
        "value_json", F.to_json(record, {"ignoreNullFields": "true"})
    ).drop("record")


def _with_default_metadata(decoded_df: DataFrame, reader: RecordSchema) -> DataFrame:
    """Attach reader defaults as metadata on the ``record`` fields, for tables that add them as new columns."""
    return decoded_df.withColumn("record", F.col("record").cast(reader.table_schema()))


def _with_header(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "schema_id": frame_schema_id("msg_value"),
            REASON_COLUMN: frame_error_reason("msg_value"),
        }
    )


def _decode_frames(
    records: DataFrame,
    registry: SchemaRegistry,
    resolution: SchemaResolution,
    is_compatible: str,
    **output_exprs: str,
) -> DataFrame:
    """Add ``schema_id``, the first matching error ``reason``, and the ``output_exprs`` columns for valid frames."""
    is_valid = f"_whole AND {is_compatible}"
    reason_cases = [
        (is_valid, "NULL"),
        ("schema_id IS NULL", REASON_COLUMN),
        ("_whole", "'incompatible'"),
        (is_in("schema_id", registry.writers), "'bad_body'"),
        (is_in("schema_id", registry.not_flat), "'unsupported_schema'"),
    ]
    columns = {
        name: f"IF({is_valid}, {expr}, NULL)" for name, expr in output_exprs.items()
    }
    columns[REASON_COLUMN] = case_when(reason_cases, "'unknown_schema'")
    return _decode_bodies(_with_header(records), resolution, HEADER_BYTES, columns)


def _decode_bodies(
    records: DataFrame,
    resolution: SchemaResolution,
    header_bytes: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Parse each body once and add ``columns``, given as SQL expressions over the output of ``resolution``.

    The optimizer inlines a regular column's expression into every filter on it, which would re-parse the bodies
    each time. A generator blocks this inlining while still allowing other filters to be pushed down to the scan.
    """
    parsed_df = records.select(
        "*", F.inline_outer(F.array(resolution.found(header_bytes)))
    )
    passthrough_cols = [f"`{name}`" for name in records.columns if name not in columns]
    derived_cols = [f"{expr} AS {name}" for name, expr in columns.items()]
    return parsed_df.selectExpr("*", *resolution.values()).selectExpr(
        *passthrough_cols, *derived_cols
    )


def _build_schema_conditions(
    key_col: str, schemas: Mapping[int | str, RecordSchema]
) -> dict[RecordSchema, str]:
    """Map each distinct schema to the SQL condition on ``key_col`` that selects it."""
    keys_by_schema = defaultdict(list)
    for key, schema in schemas.items():
        keys_by_schema[schema].append(key)
    return {schema: is_in(key_col, keys) for schema, keys in keys_by_schema.items()}


def _to_json_sql(record: str, keep_nulls: bool) -> str:
    return f"to_json({record}, map('ignoreNullFields', '{not keep_nulls}'))"
