"""Decoding, encoding and auditing Avro payloads. Invalid values are written to each run's quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.functions.frames import frame_schema_id
from logwharf.jobs.archive import validate_payloads
from logwharf.jobs.topics import migrate_to_latest_schema
from logwharf.operators import decoding, schema_audits
from logwharf.operators.encoding import encode_framed, flag_unencodable
from logwharf.operators.records import encode_key_value_hex, inspect_records
from logwharf.plans.inputs import PAGEVIEWS_TOPIC, InputTables, Workspace
from logwharf.plans.sql_parts import (
    ENVELOPE_METADATA_COLUMNS,
    PAGEVIEW_JSON_COLUMNS,
    SCHEMA_ID_EXPR,
    FRAMED_LOG_CTE,
    PLAIN_LOG_CTE,
    avro_long_sql,
    avro_string_sql,
    text,
)
from logwharf.schemas import PAGEVIEW_AVRO_SCHEMA, POSITION_COLUMNS, REASON_COLUMN
from logwharf.sinks.quarantine import read_quarantine, validate_batch
from logwharf.sources.topics import FileLog


def decode_plain_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the unframed log into typed columns; tombstones decode to nulls."""
    decoded = decoding.decode_avro(
        InputTables(spark, data_dir).table("plain_log"), PAGEVIEW_AVRO_SCHEMA
    )
    return validate_batch(decoded, Workspace(spark, "decode_plain").quarantine).select(
        *POSITION_COLUMNS, "record.*"
    )


PLAIN_PAGEVIEWS_SQL = f"{PLAIN_LOG_CTE} SELECT topic, msg_partition, msg_offset, viewtime, userid, pageid FROM plain"


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each frame into its schema ID and raw body."""
    frames = decoding.parse_frames(InputTables(spark, data_dir).table("framed_log"))
    valid_frames = validate_batch(frames, Workspace(spark, "split_frames").quarantine)
    return valid_frames.select(
        *POSITION_COLUMNS, "schema_id", F.hex("body").alias("body_hex")
    )


SPLIT_FRAMES_SQL = f"""
SELECT topic, msg_partition, msg_offset, {SCHEMA_ID_EXPR} AS schema_id, hex(msg_value)[11:] AS body_hex
FROM framed_log WHERE msg_value IS NULL OR schema_id IS NOT NULL
"""


def decode_framed_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pageview topic, resolving each writer schema version to the latest schema."""
    inputs = InputTables(spark, data_dir)
    decoded = inputs.framed_avro().decode(
        inputs.log("framed_log").read_topic(PAGEVIEWS_TOPIC), PAGEVIEWS_TOPIC
    )
    valid_records = validate_batch(
        decoded, Workspace(spark, "decode_framed").quarantine
    )
    return valid_records.select(
        *POSITION_COLUMNS, F.col("schema_id").alias("writer_schema_id"), "record.*"
    )


FRAMED_PAGEVIEWS_SQL = f"""{FRAMED_LOG_CTE}
SELECT topic, msg_partition, msg_offset, schema_id AS writer_schema_id, viewtime, userid, pageid, referrer, dwell_ms
FROM decoded WHERE topic = 'pageviews'
"""


def framed_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid frame to JSON using its writer schema; tombstones become empty strings."""
    inputs = InputTables(spark, data_dir)
    json_records = decoding.framed_to_json(
        inputs.table("framed_log"), inputs.registry()
    )
    return validate_batch(
        json_records, Workspace(spark, "framed_to_json").quarantine
    ).select(*POSITION_COLUMNS, "value_json")


WRITTEN_JSON_SQL = f"""{FRAMED_LOG_CTE}
SELECT topic, msg_partition, msg_offset, if(msg_value IS NULL, '', written_json) AS value_json
FROM framed_log LEFT JOIN written USING (msg_value) WHERE value_json IS NOT NULL
"""


def inspect_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each framed record as JSON in its writer schema, with sizes and position. Malformed records have null JSON."""
    inputs = InputTables(spark, data_dir)
    json_records = decoding.framed_to_json(
        inputs.table("framed_log"), inputs.registry(), tombstone=None
    )
    return inspect_records(json_records, F.col("value_json"))


INSPECTED_AVRO_SQL = f"""{FRAMED_LOG_CTE}
SELECT {text("msg_key")} AS key_text, octet_length(msg_key)::INT AS key_bytes, written_json AS value_json,
    octet_length(msg_value)::INT AS value_bytes, epoch_ms(msg_timestamp) AS timestamp_ms,
    topic, msg_partition, msg_offset
FROM framed_log LEFT JOIN written USING (msg_value)
"""


def encode_framed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pageview history as framed Avro records keyed by visitor, using pageview schema version 1."""
    inputs = InputTables(spark, data_dir)
    registry = inputs.registry()
    schema = registry.schema(PAGEVIEWS_TOPIC, version=1)
    schema_id = registry.schema_id(PAGEVIEWS_TOPIC, version=1)
    views = validate_batch(
        flag_unencodable(inputs.table("pageview_history"), schema),
        Workspace(spark, "encode").quarantine,
    )
    return encode_key_value_hex(
        encode_framed(views, "userid", schema, schema_id)
    ).select("key_hex", "value_hex", "ts")


_ENCODED_PAGEVIEW = f"{avro_long_sql('viewtime')} || {avro_string_sql('userid')} || {avro_string_sql('pageid')}"

ENCODED_VIEWS_SQL = f"""
SELECT hex(encode(userid)) AS key_hex,
    (SELECT printf('00%08X', schema_id) FROM schema_registry WHERE subject = 'pageviews-value' AND schema_version = 1)
    || {_ENCODED_PAGEVIEW} AS value_hex, ts
FROM pageview_history WHERE viewtime IS NOT NULL AND userid IS NOT NULL AND pageid IS NOT NULL
"""


def reencode_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the pageview topic with its latest schema so that older versions can be retired."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "migrated")
    migrate_to_latest_schema(
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        inputs.registry(),
        workspace.table_path,
        workspace.quarantine,
    )
    return encode_key_value_hex(FileLog(spark, workspace.table_path).read_topic())


MIGRATED_RECORDS_SQL = f"""{FRAMED_LOG_CTE}
SELECT DISTINCT hex(msg_key) AS key_hex,
    printf('00%08X', reader_id) || {_ENCODED_PAGEVIEW} || {avro_string_sql("referrer")}
    || if(dwell_ms IS NULL, '00', '02' || {avro_long_sql("dwell_ms")}) AS value_hex, {ENVELOPE_METADATA_COLUMNS}
FROM decoded WHERE topic = 'pageviews'
"""


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the entire framed log and return the quarantined records with their rejection reasons."""
    inputs = InputTables(spark, data_dir)
    quarantine_path = Workspace(spark, "validate").quarantine
    validate_payloads(inputs.table("framed_log"), inputs.registry(), quarantine_path)
    return read_quarantine(spark, quarantine_path).select(
        *POSITION_COLUMNS,
        REASON_COLUMN,
        frame_schema_id("msg_value").alias("schema_id"),
        F.hex("msg_value").alias("value_hex"),
    )


BAD_PAYLOADS_SQL = f"""{FRAMED_LOG_CTE},
bad AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_value, {SCHEMA_ID_EXPR} AS schema_id
    FROM framed_log ANTI JOIN decoded USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition, msg_offset,
    CASE WHEN octet_length(msg_value) < 5 THEN 'too_short'
        WHEN schema_id IS NULL THEN 'bad_magic'
        WHEN schema_id NOT IN (SELECT schema_id FROM schema_registry) THEN 'unknown_schema'
        WHEN msg_value NOT IN (SELECT msg_value FROM written) THEN 'bad_body'
        ELSE 'incompatible' END AS reason,
    schema_id, hex(msg_value) AS value_hex
FROM bad
"""


def recover_misframed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the framing of each record in the unframed log and decode it, including records framed by mistake."""
    inputs = InputTables(spark, data_dir)
    records = (
        inputs.table("plain_log").select(*POSITION_COLUMNS, "msg_value").distinct()
    )
    recovered = decoding.decode_mixed_framing(
        records, inputs.registry(), PAGEVIEW_AVRO_SCHEMA
    )
    return recovered.select(*POSITION_COLUMNS, "framing", "record.*")


RECOVERED_RECORDS_SQL = f"""{PLAIN_LOG_CTE},
readings AS (
    SELECT msg_value, if(layout = 'plain', 'plain', 'framed') AS framing, written_json AS record
    FROM whole WHERE list_has_all(names, ['viewtime', 'userid', 'pageid'])
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY framing DESC) = 1
)
SELECT DISTINCT topic, msg_partition, msg_offset,
    coalesce(framing, if(msg_value IS NULL, 'tombstone', 'broken')) AS framing, {PAGEVIEW_JSON_COLUMNS}
FROM plain_log LEFT JOIN readings USING (msg_value)
"""


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema versions producers write on each day."""
    inputs = InputTables(spark, data_dir)
    return schema_audits.compute_schema_version_usage(
        inputs.table("framed_log"), inputs.registry()
    )


VERSION_USAGE_SQL = f"""
WITH usage AS (
    SELECT topic, timezone('UTC', msg_timestamp)::DATE AS record_date, {SCHEMA_ID_EXPR} AS id,
        count(*) AS records, sum(octet_length(msg_value))::BIGINT AS value_bytes
    FROM (SELECT DISTINCT * FROM framed_log) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT topic, record_date, id AS schema_id,
    (SELECT max(schema_version) FROM schema_registry WHERE schema_id = id AND subject = topic || '-value')
        AS schema_version,
    id IN (SELECT schema_id FROM schema_registry) AS registered, records, value_bytes
FROM usage
"""


def reader_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each schema version's compatibility, as the reader schema, with the actual records in its topic."""
    inputs = InputTables(spark, data_dir)
    return schema_audits.compute_reader_compatibility(
        inputs.table("framed_log"), inputs.registry()
    )


READER_COMPATIBILITY_SQL = f"""{FRAMED_LOG_CTE}
SELECT topic, schema_version, count(*) FILTER (resolves) AS readable, count(*) FILTER (NOT resolves) AS unreadable,
    count(*) FILTER (resolves AND defaulted) AS defaulted, count(*) FILTER (resolves AND lossy) AS lossy
FROM (SELECT DISTINCT * FROM framed_log) JOIN resolved USING (topic, msg_value) GROUP BY ALL
"""
