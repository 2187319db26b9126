"""Decode nested Avro records. The ``decoding`` module delegates nested schemas here; the output columns are the same."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.avro_sql import to_json_sql, resolve
from logwharf.functions.avro_trees import read_nested_records
from logwharf.functions.avro_types import AvroType
from logwharf.functions.frames import HEADER_BYTES, frame_error_reason, frame_schema_id
from logwharf.functions.sql_text import case_when, is_in
from logwharf.registry import SchemaRegistry
from logwharf.schemas import REASON_COLUMN


class ReaderSpec(NamedTuple):
    """The ``reader`` schema for records written with one of ``writer_ids`` that match the SQL predicate ``applies``."""

    reader: AvroType
    writer_ids: Sequence[int]
    applies: str = "true"


def decode_nested(
    records: DataFrame, schema: AvroType, as_json: bool = False
) -> DataFrame:
    """Decode unframed values, adding ``reason`` and ``record`` (or ``value_json`` if ``as_json`` is set)."""
    prepared = records.withColumns(
        {
            "schema_id": F.expr("IF(msg_value IS NULL, NULL, 0)"),
            REASON_COLUMN: F.expr("string(NULL)"),
        }
    )
    return _decode(
        prepared, {0: schema}, [], 0, [ReaderSpec(schema, [0])], as_json, False
    ).drop("schema_id")


def decode_nested_frames(
    records: DataFrame,
    registry: SchemaRegistry,
    reader_specs: Sequence[ReaderSpec],
    as_json: bool = False,
    keep_nulls: bool = False,
) -> DataFrame:
    """Decode framed values using the first matching reader spec.

    Adds ``schema_id``, ``reason`` and ``record`` (or ``value_json`` if ``as_json`` is set).
    """
    framed = records.withColumns(
        {
            "schema_id": frame_schema_id("msg_value"),
            REASON_COLUMN: frame_error_reason("msg_value"),
        }
    )
    return _decode(
        framed,
        registry.types,
        registry.ids,
        HEADER_BYTES,
        reader_specs,
        as_json,
        keep_nulls,
    )


def _decode(
    records: DataFrame,
    writer_schemas: Mapping[int, AvroType],
    registered_ids: Sequence[int],
    header_bytes: int,
    reader_specs: Sequence[ReaderSpec],
    as_json: bool,
    keep_nulls: bool,
) -> DataFrame:
    tree_indexes, value_cases = {}, []
    for reader, writer_ids, predicate in reader_specs:
        for writer_id in writer_ids:
            value, is_compatible = resolve(
                writer_schemas[writer_id],
                reader,
                f"_tree_{tree_indexes.get(writer_id, len(tree_indexes))}",
            )
            if is_compatible != "false":
                tree_indexes.setdefault(writer_id, len(tree_indexes))
                condition = f"_whole AND schema_id = {writer_id} AND {predicate} AND {is_compatible}"
                value_cases.append(
                    (
                        condition,
                        to_json_sql(reader, value, keep_nulls) if as_json else value,
                    )
                )
    reason_cases = [
        *((condition, "NULL") for condition, _ in value_cases),
        ("schema_id IS NULL", REASON_COLUMN),
        ("_whole", "'incompatible'"),
        (is_in("schema_id", writer_schemas), "'bad_body'"),
        (is_in("schema_id", registered_ids), "'unsupported_schema'"),
    ]
    output_column, spark_type = (
        ("value_json", "string")
        if as_json
        else ("record", reader_specs[0].reader.spark_type)
    )
    decoded = F.struct(
        F.expr(case_when(reason_cases, "'unknown_schema'")).alias("_reason"),
        F.expr(case_when(value_cases, f"cast(NULL AS {spark_type})")).alias(
            output_column
        ),
    )
    trees = read_nested_records(
        "msg_value", "schema_id", writer_schemas, list(tree_indexes), header_bytes
    )
    # Wrap the parsing and the result in generators so Spark evaluates them once, not again in every downstream filter.
    parsed = records.select("*", F.inline_outer(F.array(trees)))
    passthrough_columns = [
        column
        for column in records.columns
        if column not in (output_column, REASON_COLUMN)
    ]
    return parsed.select(
        *passthrough_columns, F.inline_outer(F.array(decoded))
    ).withColumnRenamed("_reason", REASON_COLUMN)
