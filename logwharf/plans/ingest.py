"""Batch ingestion: archiving topics, incremental runs and plain inserts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.jobs.archive import copy_topic, land_all_topics
from logwharf.jobs.incremental import IncrementalIngest
from logwharf.operators.records import encode_key_value_hex, to_pageview_rows
from logwharf.plans.inputs import PAGEVIEWS_TOPIC, InputTables, Workspace
from logwharf.plans.sql_parts import (
    ENVELOPE_METADATA_COLUMNS,
    PAST_SAVED_OFFSET_PREDICATE,
    FRAMED_LOG_CTE,
    PLAIN_LOG_CTE,
    build_decode_ctes,
)
from logwharf.schemas import PAGEVIEW_ROW_SCHEMA, get_table_name, get_table_path
from logwharf.scratch import materialize
from logwharf.sinks.folders import insert, read_inserted
from logwharf.sinks.quarantine import validate_batch
from logwharf.small_tables import collect_metadata, create_local_df
from logwharf.sources.files import read_table
from logwharf.sources.payloads import PlainAvro
from logwharf.sources.topics import DeliveredLog

CATCH_UP_RUNS = 4

# Output schema for the union of the typed tables of all pageview topics.
ALL_TOPICS_COLUMNS = (
    "table_name string, viewtime bigint, userid string, pageid string, referrer string, dwell_ms bigint, "
    "device string, msg_partition int, msg_offset bigint, msg_timestamp timestamp"
)


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw pageview topic into a table and return its contents."""
    base_path = Workspace(spark, "archive").base_path
    copy_topic(
        InputTables(spark, data_dir).log("framed_log"), PAGEVIEWS_TOPIC, base_path
    )
    return encode_key_value_hex(
        read_table(spark, get_table_path(base_path, PAGEVIEWS_TOPIC))
    )


ARCHIVED_RECORDS_SQL = f"""
SELECT hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, {ENVELOPE_METADATA_COLUMNS} FROM framed_log WHERE topic = 'pageviews'
"""


def _build_ingest_from_saved_offsets(
    spark: SparkSession, data_dir: str
) -> IncrementalIngest:
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "incremental")
    return IncrementalIngest(
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        workspace.base_path,
        inputs.framed_avro(),
        saved_offsets=inputs.table("saved_offsets"),
        quarantine=workspace.quarantine,
    )


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pageviews from the saved offsets onward into a typed table and return its contents."""
    ingest = _build_ingest_from_saved_offsets(spark, data_dir)
    ingest.run()
    return ingest.table.read()


NEW_PAGEVIEWS_SQL = f"""{FRAMED_LOG_CTE}
SELECT viewtime, userid, pageid, referrer, dwell_ms, msg_partition, msg_offset, msg_timestamp
FROM views AS log WHERE {PAST_SAVED_OFFSET_PREDICATE}
"""


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the pageview backlog in ``CATCH_UP_RUNS`` bounded runs and return the run history."""
    ingest = _build_ingest_from_saved_offsets(spark, data_dir)
    ingest.catch_up(
        records_per_run=max(1, math.ceil(ingest.largest_backlog() / CATCH_UP_RUNS))
    )
    return ingest.history().drop("rows_read")


CATCH_UP_RUNS_SQL = f"""{FRAMED_LOG_CTE},
backlog AS (
    SELECT *, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS place
    FROM (
        SELECT DISTINCT msg_partition, msg_offset FROM framed_log AS log
        WHERE topic = 'pageviews' AND {PAST_SAVED_OFFSET_PREDICATE}
    )
),
runs AS (SELECT *, ((place - 1) // ((max(place) OVER () + 3) // 4) + 1)::INT AS run_no FROM backlog)
SELECT run_no, msg_partition, count(DISTINCT msg_offset) AS records, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, count(record) AS rows_landed
FROM runs LEFT JOIN views USING (msg_partition, msg_offset) GROUP BY ALL
"""


def ingest_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery of the pageview topic into a catalog table and query per-page totals after each run."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "catalog_ingest")
    deliveries = (
        inputs.table("delivered_log")
        .where(F.col("topic") == PAGEVIEWS_TOPIC)
        .select("delivery_no")
        .distinct()
    )
    sink_options = {
        "quarantine": workspace.quarantine,
        "table_format": "parquet",
        "database": workspace.database(),
    }
    page_totals_sql = """
        SELECT bigint(:delivery) AS delivery_no, pageid, count(*) AS views, count(DISTINCT userid) AS visitors,
            max(msg_timestamp) AS last_ts
        FROM IDENTIFIER(:name) GROUP BY pageid"""
    totals = create_local_df(
        spark,
        [],
        "delivery_no bigint, pageid string, views bigint, visitors bigint, last_ts timestamp",
    )
    for (delivery_no,) in sorted(collect_metadata(deliveries, "deliveries")):
        log = DeliveredLog(spark, inputs.path("delivered_log"), delivery_no)
        ingest = IncrementalIngest(
            log,
            PAGEVIEWS_TOPIC,
            workspace.base_path,
            inputs.framed_avro(),
            **sink_options,
        )
        ingest.run()
        current_totals = spark.sql(
            page_totals_sql, {"delivery": delivery_no, "name": ingest.table.name}
        )
        totals = totals.union(materialize(current_totals, "page_totals"))
    return totals


TOTALS_PER_DELIVERY_SQL = f"""{build_decode_ctes("delivered_log")},
ends AS (
    SELECT msg_partition, delivery_no, max(max(msg_offset)) OVER (
        PARTITION BY msg_partition ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS read_up_to
    FROM delivered_log WHERE topic = 'pageviews' GROUP BY msg_partition, delivery_no
),
landed AS (FROM views JOIN ends USING (msg_partition, delivery_no) WHERE read_up_to IS NULL OR msg_offset > read_up_to)
SELECT runs.delivery_no, pageid, count(*) AS views, count(DISTINCT userid) AS visitors, max(msg_timestamp) AS last_ts
FROM (SELECT DISTINCT delivery_no FROM ends) AS runs JOIN landed ON landed.delivery_no <= runs.delivery_no GROUP BY ALL
"""


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each topic of the framed log into its own typed table and return the union of those tables."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "all_topics")
    table_paths = land_all_topics(
        inputs.log("framed_log"),
        inputs.registry(),
        workspace.base_path,
        workspace.quarantine,
    )
    combined_df = empty_df = create_local_df(spark, [], ALL_TOPICS_COLUMNS)
    for topic, path in table_paths.items():
        topic_df = read_table(spark, path).withColumn(
            "table_name", F.lit(get_table_name(topic))
        )
        combined_df = combined_df.unionByName(topic_df, allowMissingColumns=True)
    return combined_df.select(*empty_df.columns)


ALL_TOPICS_SQL = f"""{FRAMED_LOG_CTE}
SELECT replace(topic, '-', '_') AS table_name, viewtime, userid, pageid, referrer, dwell_ms, device,
    msg_partition, msg_offset, msg_timestamp
FROM decoded WHERE record IS NOT NULL
"""


def insert_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unframed log's views to the pageview history, partitioned by page, and return the table."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "pageviews")
    insert(
        inputs.table("pageview_history"), workspace.table_path, partition_by="pageid"
    )
    decoded = validate_batch(
        PlainAvro().decode(inputs.table("plain_log")), workspace.quarantine
    )
    insert(to_pageview_rows(decoded), workspace.table_path, partition_by="pageid")
    return read_inserted(
        spark, workspace.table_path, PAGEVIEW_ROW_SCHEMA, partition_by="pageid"
    )


HISTORY_WITH_INSERTS_SQL = f"""{PLAIN_LOG_CTE}
SELECT viewtime, userid, pageid, ts FROM pageview_history
UNION ALL
SELECT viewtime, userid, pageid, msg_timestamp FROM plain WHERE record IS NOT NULL
"""
