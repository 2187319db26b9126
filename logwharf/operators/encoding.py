"""Serialize rows to topic records with framed Avro values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.avro_bytes import encode_record
from logwharf.functions.avro_schema import RecordSchema
from logwharf.functions.frames import build_header
from logwharf.operators.keyed import flag_nulls


def flag_unencodable(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add a ``reason`` to rows with a null in any required field of ``schema``."""
    return flag_nulls(df, [field.name for field in schema.fields if not field.nullable])


def framed_value(record: Column, schema: RecordSchema, schema_id: int) -> Column:
    """Encode a struct as framed Avro. A null struct becomes a tombstone; a null required field raises an error."""
    values = []
    for field in schema.fields:
        value = record[field.name].cast(field.spark_type)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"required field {field.name} is null")
            )
        values.append(value.alias(field.name))
    body = encode_record(F.when(record.isNotNull(), F.struct(*values)), schema)
    return F.when(record.isNotNull(), F.concat(F.lit(build_header(schema_id)), body))


def encode_framed(
    df: DataFrame, key_col: str, schema: RecordSchema, schema_id: int
) -> DataFrame:
    """Add ``msg_key`` (``key_col`` as UTF-8) and ``msg_value`` (the ``schema`` columns as framed Avro)."""
    record = F.struct(*[field.name for field in schema.fields])
    return df.withColumns(
        {
            "msg_key": F.col(key_col).cast("string").cast("binary"),
            "msg_value": framed_value(record, schema, schema_id),
        }
    )
