"""Repair plans for ingested tables. Each plan first writes the table in its current state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.jobs.maintenance import (
    erase_visitors,
    merge_topic,
    promote_landed_json,
    reload_table,
    replace_day,
)
from logwharf.operators.json_values import profile_json
from logwharf.plans.inputs import (
    PAGEVIEWS_TOPIC,
    PROFILES_TOPIC,
    InputTables,
    Workspace,
)
from logwharf.plans.sql_parts import (
    ENVELOPE_METADATA_COLUMNS,
    LATEST_PROFILE_RECORDS,
    PAGEVIEW_JSON_COLUMNS,
    FRAMED_LOG_CTE,
    text,
)
from logwharf.schemas import LANDED_RECORD_SCHEMA, PAGEVIEW_ROW_SCHEMA
from logwharf.sinks.table import Table, by_day

BACKFILL_DATE = date(2025, 3, 3)

# Fields in the JSON values written by earlier ingestion jobs.
LANDED_FIELDS = ("viewtime", "userid", "pageid")

_FRESH_RECORDS_CTE = f"""{FRAMED_LOG_CTE},
fresh AS (
    SELECT DISTINCT {text("msg_key")} AS msg_key,
        if(record IS NULL, NULL, to_json(struct_pack(viewtime, userid, pageid))::VARCHAR) AS msg_value,
        {ENVELOPE_METADATA_COLUMNS}
    FROM decoded WHERE topic = 'pageviews'
)"""


def _write_to_table(df: DataFrame, workspace: Workspace, time_column: str) -> Table:
    table = Table(df.sparkSession, workspace.table_path, by_day(time_column))
    table.append(df)
    return table


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-decode the pageview topic, upsert it by topic, partition and offset, and return the landing table."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "merged")
    table = _write_to_table(inputs.table("landed_records"), workspace, "msg_timestamp")
    merge_topic(
        table,
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        inputs.framed_avro(),
        workspace.quarantine,
        LANDED_FIELDS,
    )
    return table.read()


MERGED_RECORDS_SQL = f"""{_FRESH_RECORDS_CTE}
SELECT * FROM landed_records ANTI JOIN fresh USING (topic, msg_partition, msg_offset) UNION ALL FROM fresh
"""


def backfill_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``BACKFILL_DATE`` from the pageview topic and return the landing table."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "backfilled")
    table = _write_to_table(inputs.table("landed_records"), workspace, "msg_timestamp")
    log = inputs.log("framed_log")
    decoder = inputs.framed_avro()
    replace_day(
        table,
        log,
        PAGEVIEWS_TOPIC,
        BACKFILL_DATE,
        decoder,
        workspace.quarantine,
        LANDED_FIELDS,
    )
    return table.read()


BACKFILLED_RECORDS_SQL = f"""{_FRESH_RECORDS_CTE}
FROM landed_records WHERE topic != 'pageviews' OR timezone('UTC', msg_timestamp)::DATE != DATE '2025-03-03'
UNION ALL
FROM fresh WHERE timezone('UTC', msg_timestamp)::DATE = DATE '2025-03-03'
"""


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the pageviews of visitors who deleted their profile and return the remaining history."""
    inputs = InputTables(spark, data_dir)
    table = _write_to_table(
        inputs.table("pageview_history"), Workspace(spark, "erased"), "ts"
    )
    erase_visitors(table, inputs.log("keyed_log").read_topic(PROFILES_TOPIC))
    return table.read()


REMAINING_VIEWS_SQL = f"""
SELECT * FROM pageview_history
ANTI JOIN (FROM {LATEST_PROFILE_RECORDS} WHERE msg_value IS NULL) ON encode(userid) = msg_key
"""


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the corrupt landing table, reload it from the pageview topic, and return per-partition statistics."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "rebuilt")
    table = workspace.catalog_table()
    table.create(LANDED_RECORD_SCHEMA, partition_by="msg_partition")
    table.append(inputs.table("landed_records"))

    reload_table(
        table,
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        inputs.framed_avro(),
        workspace.quarantine,
    )
    return (
        table.read()
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("msg_value")).alias("null_values"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


REBUILT_PARTITIONS_SQL = f"""{FRAMED_LOG_CTE}
SELECT msg_partition, count(*) AS row_count, count(*) - count(record) AS null_values,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM decoded WHERE topic = 'pageviews' GROUP BY ALL
"""


def landed_json_to_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing table's valid JSON values into a typed pageview table and return its rows."""
    workspace = Workspace(spark, "promoted")
    target = workspace.catalog_table()
    promote_landed_json(
        InputTables(spark, data_dir).table("landed_records"),
        target,
        workspace.quarantine,
    )
    return target.read().select(*PAGEVIEW_ROW_SCHEMA.names)


PROMOTED_VIEWS_SQL = f"""
SELECT {PAGEVIEW_JSON_COLUMNS}, msg_timestamp AS ts
FROM (SELECT try_cast(msg_value AS JSON) AS record, msg_timestamp FROM landed_records)
WHERE json_type(record, '$.viewtime') LIKE '%BIGINT' AND try_cast(record ->> 'viewtime' AS BIGINT) IS NOT NULL
    AND json_type(record, '$.userid') = 'VARCHAR' AND json_type(record, '$.pageid') = 'VARCHAR'
"""


def profile_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landing table's JSON fields and types by day to detect schema drift and days with blank values."""
    return profile_json(InputTables(spark, data_dir).table("landed_records"))
