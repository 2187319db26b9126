"""Row-level transformations of topic records. All are shuffle-free and support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.text import utf8_text
from logwharf.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS

# Column names used by Spark's Kafka connector, in envelope schema order.
CONNECTOR_COLUMNS = [
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
]

SOURCE_POSITION = ["msg_partition", "msg_offset", "msg_timestamp"]


def select_envelope_columns(records: DataFrame) -> DataFrame:
    """Select the envelope columns, failing before any row is read if one is missing or has the wrong type."""
    if set(CONNECTOR_COLUMNS) <= set(records.columns):
        records = records.select(*CONNECTOR_COLUMNS).toDF(*ENVELOPE_SCHEMA.names)
    actual_types = dict(records.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in ENVELOPE_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("not topic records: " + "; ".join(errors))
    return records.select(*ENVELOPE_SCHEMA.names)


def decode_key_value_utf8(records: DataFrame) -> DataFrame:
    """Decode the key and value as UTF-8 strings."""
    return records.withColumns(
        {name: utf8_text(F.col(name)) for name in ("msg_key", "msg_value")}
    )


def encode_key_value_hex(records: DataFrame) -> DataFrame:
    """Hex-encode the key and value, renaming them to ``key_hex`` and ``value_hex``."""
    column_mapping = {"msg_key": "key_hex", "msg_value": "value_hex"}
    return records.withColumns(
        {name: F.hex(name) for name in column_mapping}
    ).withColumnsRenamed(column_mapping)


def with_constant(
    rows: DataFrame, name: str = "happy", value: object = "data is fun"
) -> DataFrame:
    """Add a non-nullable constant column. Intended for use with ``DataFrame.transform``."""
    return rows.withColumn(name, F.lit(value))


def flatten_with_source_position(decoded: DataFrame) -> DataFrame:
    """Flatten ``record`` into columns, followed by its source position. Rows with a null ``record`` are dropped."""
    return decoded.where(F.col("record").isNotNull()).select(
        "record.*", *SOURCE_POSITION
    )


def to_pageview_rows(decoded: DataFrame) -> DataFrame:
    """Convert decoded records to pageview table rows, using the record timestamp as ``ts``."""
    views = flatten_with_source_position(decoded)
    return views.select(
        "viewtime", "userid", "pageid", F.col("msg_timestamp").alias("ts")
    )


def to_landed_records(records: DataFrame) -> DataFrame:
    """Convert records to the landed table schema: the envelope with a string key and ``value_json`` as the value."""
    landed = records.withColumns(
        {"msg_key": utf8_text(F.col("msg_key")), "msg_value": F.col("value_json")}
    )
    return landed.select(*ENVELOPE_SCHEMA.names)


def inspect_records(records: DataFrame, display_value: Column) -> DataFrame:
    """Return each record's key, ``display_value``, raw key and value sizes in bytes, timestamp and position."""
    return records.select(
        utf8_text(F.col("msg_key")).alias("key_text"),
        F.octet_length("msg_key").alias("key_bytes"),
        display_value,
        F.octet_length("msg_value").alias("value_bytes"),
        F.unix_millis("msg_timestamp").alias("timestamp_ms"),
        *POSITION_COLUMNS,
    )


def parse_keyed_lines(lines: DataFrame, delimiter: str = ":") -> DataFrame:
    """Split ``line_text`` on the first delimiter, replacing it with ``msg_key`` and ``msg_value``.

    An empty value becomes a tombstone and an empty key becomes null. A line without the delimiter is
    treated as a value with a null key. Empty lines are dropped.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    line, empty = F.col("line_text"), F.lit("")
    delimiter_pos = F.instr(line, delimiter)
    key = F.when(delimiter_pos > 0, F.substr(line, F.lit(1), delimiter_pos - 1))
    value = F.when(
        delimiter_pos > 0, F.substr(line, delimiter_pos + len(delimiter))
    ).otherwise(line)
    parsed_columns = {
        "msg_key": F.nullif(key, empty),
        "msg_value": F.nullif(value, empty),
    }
    return lines.where(line != empty).withColumns(parsed_columns).drop("line_text")
