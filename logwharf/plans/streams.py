"""Streaming ingestion plans. Each plan streams the captured log to completion, then returns the sink's contents."""

from pyspark.sql import DataFrame, SparkSession

from logwharf.operators.records import decode_key_value_utf8
from logwharf.plans.inputs import (
    PAGEVIEWS_TOPIC,
    PLAIN_PAGEVIEWS_TOPIC,
    PROFILES_TOPIC,
    InputTables,
    Workspace,
)
from logwharf.plans.sql_parts import (
    LANDED_COLUMNS,
    LATEST_PROFILE_RECORDS,
    FRAMED_LOG_CTE,
    PLAIN_LOG_CTE,
    crc32_sql,
    text,
)
from logwharf.schemas import (
    DECLARED_TOPICS,
    LANDED_RECORD_SCHEMA,
    PAGEVIEW_ROW_SCHEMA,
    POSITION_COLUMNS,
    get_table_path,
)
from logwharf.sinks.keyed_table import open_table
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.payloads import PlainAvro
from logwharf.streaming.landing import (
    enrich_views,
    ingest_append,
    ingest_pageviews,
    ingest_upsert,
    land_each_view_once,
)
from logwharf.streaming.publishing import republish_as_json

PROCESSED_TOPIC = "pageviews-processed"


def stream_upsert_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the unframed topic as JSON, keyed by record timestamp, so only one record per timestamp is retained."""
    log = InputTables(spark, data_dir).log("plain_log")
    workspace = Workspace(spark, "upsert_by_time")
    ingest_upsert(
        log,
        PLAIN_PAGEVIEWS_TOPIC,
        workspace.base_path,
        PlainAvro(),
        workspace.until_drained,
        keys=["msg_timestamp"],
        quarantine=workspace.quarantine,
    ).wait()
    return open_table(
        spark, get_table_path(workspace.base_path, PLAIN_PAGEVIEWS_TOPIC)
    ).read()


LATEST_PER_TIMESTAMP_SQL = f"""{PLAIN_LOG_CTE}
SELECT {LANDED_COLUMNS} FROM plain WHERE topic = 'pageviews-plain'
QUALIFY row_number() OVER (PARTITION BY msg_timestamp ORDER BY msg_partition DESC, msg_offset DESC) = 1
"""


def stream_framed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pageview topic as JSON, keyed by topic, partition and offset, deduplicating only redeliveries."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "upsert_by_position")
    log = inputs.log("framed_log")
    decoder = inputs.framed_avro()
    ingest_upsert(
        log,
        PAGEVIEWS_TOPIC,
        workspace.base_path,
        decoder,
        workspace.until_drained,
        quarantine=workspace.quarantine,
    ).wait()
    return open_table(
        spark, get_table_path(workspace.base_path, PAGEVIEWS_TOPIC)
    ).read()


DEDUPLICATED_BY_POSITION_SQL = f"{FRAMED_LOG_CTE} SELECT DISTINCT {LANDED_COLUMNS} FROM decoded WHERE topic = 'pageviews'"


def stream_append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unframed topic as JSON to a catalog table partitioned by topic partition."""
    log = InputTables(spark, data_dir).log("plain_log")
    workspace = Workspace(spark, "landed_plain")
    target = workspace.catalog_table()
    ingest_append(
        log,
        [PLAIN_PAGEVIEWS_TOPIC],
        target,
        PlainAvro(),
        workspace.until_drained,
        workspace.quarantine,
    ).wait()
    return target.read().select(*LANDED_RECORD_SCHEMA.names)


LANDED_PLAIN_SQL = f"{PLAIN_LOG_CTE} SELECT {LANDED_COLUMNS} FROM plain WHERE topic = 'pageviews-plain'"


def stream_framed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each framed topic with its latest schema and append the records as JSON to one catalog table."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "landed_framed")
    target = workspace.catalog_table()
    log = inputs.log("framed_log")
    all_topics = []
    ingest_append(
        log,
        all_topics,
        target,
        inputs.framed_avro(),
        workspace.until_drained,
        workspace.quarantine,
    ).wait()
    return target.read().select(*LANDED_RECORD_SCHEMA.names)


LANDED_FRAMED_SQL = f"{FRAMED_LOG_CTE} SELECT {LANDED_COLUMNS} FROM decoded"


def stream_pageview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pageview topic as typed columns to a catalog table partitioned by page."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "pageviews")
    target = workspace.catalog_table()
    log = inputs.log("framed_log")
    ingest_pageviews(
        log,
        PAGEVIEWS_TOPIC,
        target,
        inputs.framed_avro(),
        workspace.until_drained,
        workspace.quarantine,
    ).wait()
    return target.read().select(*PAGEVIEW_ROW_SCHEMA.names)


TYPED_PAGEVIEWS_SQL = (
    f"{FRAMED_LOG_CTE} SELECT viewtime, userid, pageid, msg_timestamp AS ts FROM views"
)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pageviews in the unframed log, dropping redeliveries and producer retries."""
    workspace = Workspace(spark, "views_once")
    decoded_df = PlainAvro().decode(
        InputTables(spark, data_dir).log("plain_log").stream_topic()
    )
    land_each_view_once(
        decoded_df, workspace.table_path, workspace.until_drained, workspace.quarantine
    ).wait()
    return open_table(spark, workspace.table_path).read()


# Assumes the log fits in one micro-batch; otherwise ts is the earliest timestamp in the pageview's first batch.
DISTINCT_VIEWS_SQL = f"""{PLAIN_LOG_CTE}
SELECT viewtime, userid, pageid, min(msg_timestamp) AS ts FROM plain WHERE record IS NOT NULL GROUP BY ALL
"""


def stream_enrich_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pageview in the unframed log with the visitor's current profile."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "enriched")
    decoded_df = PlainAvro().decode(inputs.log("plain_log").stream_topic())
    pageviews_df = decoded_df.where(decoded_df.record.isNotNull()).select(
        *POSITION_COLUMNS, "record.*"
    )
    enrich_views(
        pageviews_df,
        inputs.log("keyed_log").read_topic(PROFILES_TOPIC),
        workspace.table_path,
        workspace.until_drained,
    ).wait()
    return open_table(spark, workspace.table_path).read()


ENRICHED_VIEWS_SQL = f"""{PLAIN_LOG_CTE},
profiles AS (SELECT msg_key AS visitor, {text("msg_value")} AS profile FROM {LATEST_PROFILE_RECORDS})
SELECT topic, msg_partition, msg_offset, viewtime, userid, pageid, profile
FROM plain LEFT JOIN profiles ON encode(userid) = visitor WHERE record IS NOT NULL
"""


def stream_processed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the pageview topic with string keys and JSON values for consumers without Avro support."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "processed")
    target = TopicLog(
        spark, workspace.base_path, PROCESSED_TOPIC, DECLARED_TOPICS[PROCESSED_TOPIC]
    )
    log = inputs.log("framed_log")
    decoder = inputs.framed_avro()
    republish_as_json(
        log,
        PAGEVIEWS_TOPIC,
        target,
        decoder,
        workspace.until_drained,
        workspace.quarantine,
    ).wait()
    return decode_key_value_utf8(target.read()).selectExpr(
        "msg_key AS key", "msg_value AS value", "msg_partition"
    )


PROCESSED_RECORDS_SQL = f"""{FRAMED_LOG_CTE}
SELECT key, value, ((coalesce({crc32_sql("encode(key)")}, msg_offset) % 5 + 5) % 5)::INT AS msg_partition
FROM (SELECT {text("msg_key")} AS key, record AS value, msg_offset FROM views)
"""
