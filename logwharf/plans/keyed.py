"""Keyed state: compaction, precombining, ordered upserts, change history and point-in-time queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.functions.text import utf8_text
from logwharf.functions.times import utc_monday
from logwharf.jobs.maintenance import upsert_batches_in_order
from logwharf.operators.keyed import (
    change_history,
    compact,
    flag_nulls,
    latest_by_key,
    state_as_of,
)
from logwharf.operators.profiles import with_profile_as_of
from logwharf.operators.records import decode_key_value_utf8
from logwharf.plans.inputs import PROFILES_TOPIC, InputTables, Workspace
from logwharf.plans.sql_parts import ENVELOPE_METADATA_COLUMNS, text
from logwharf.sinks.keyed_table import KeyedTable, MergeRule, open_table
from logwharf.sinks.quarantine import validate_batch
from logwharf.streaming.landing import mirror_compacted

VIEW_ORDER = ["viewtime", "ts", "pageid"]
RESTORE_POINT = datetime(2025, 2, 24, tzinfo=UTC)

_LATEST_VIEW_FIRST = (
    "viewtime DESC NULLS LAST, ts DESC NULLS LAST, pageid DESC NULLS LAST"
)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each key in the keyed log, excluding deleted keys."""
    return decode_key_value_utf8(
        compact(InputTables(spark, data_dir).table("keyed_log"))
    )


def stream_compacted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the keyed log into a compacted table, producing the same result as ``compact_log``."""
    log = InputTables(spark, data_dir).log("keyed_log")
    workspace = Workspace(spark, "compacted")
    mirror_compacted(
        log.stream_topic(), workspace.table_path, workspace.until_drained
    ).wait()
    return decode_key_value_utf8(open_table(spark, workspace.table_path).read())


COMPACTED_LOG_SQL = f"""
SELECT {text("msg_key")} AS msg_key, {text("msg_value")} AS msg_value, {ENVELOPE_METADATA_COLUMNS}
FROM (
    FROM keyed_log WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC) = 1
) AS latest WHERE latest.msg_value IS NOT NULL
"""


def precombine_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's latest view by viewtime. Views with a null ``userid`` are quarantined."""
    flagged_views = flag_nulls(
        InputTables(spark, data_dir).table("pageview_history"), ["userid"]
    )
    return latest_by_key(
        validate_batch(flagged_views, Workspace(spark, "precombine").quarantine),
        ["userid"],
        VIEW_ORDER,
    )


LATEST_VIEWS_SQL = f"""
FROM pageview_history WHERE userid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {_LATEST_VIEW_FIRST}) = 1
"""


def upsert_ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pageview history by visitor in weekly batches. Later batches take precedence regardless of viewtime."""
    workspace = Workspace(spark, "weekly_upserts")
    views = validate_batch(
        flag_nulls(
            InputTables(spark, data_dir).table("pageview_history"), ["userid", "ts"]
        ),
        workspace.quarantine,
    )
    table = KeyedTable(
        spark,
        workspace.table_path,
        MergeRule(["userid"], VIEW_ORDER, later_batch_wins=True),
    )
    upsert_batches_in_order(
        table, views.withColumn("batch_date", utc_monday(F.col("ts"))), "batch_date"
    )
    return table.read()


WEEKLY_UPSERTS_SQL = f"""
SELECT *, date_trunc('week', timezone('UTC', ts))::DATE AS batch_date
FROM pageview_history WHERE userid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY batch_date DESC, {_LATEST_VIEW_FIRST}) = 1
"""


def keyed_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed log's state as of ``RESTORE_POINT`` and whether each key is now the same, changed or deleted."""
    return decode_key_value_utf8(
        state_as_of(InputTables(spark, data_dir).table("keyed_log"), RESTORE_POINT)
    )


RESTORED_STATE_SQL = f"""
WITH now AS (
    FROM keyed_log
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC) = 1
), past AS (
    FROM keyed_log WHERE msg_timestamp < TIMESTAMPTZ '2025-02-24 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC) = 1
)
SELECT topic, msg_partition, past.msg_offset, {text("past.msg_key")} AS msg_key, {text("past.msg_value")} AS msg_value,
    CASE WHEN now.msg_value IS NULL THEN 'deleted' WHEN now.msg_value = past.msg_value THEN 'same'
        ELSE 'changed' END AS fate
FROM past JOIN now USING (topic, msg_partition, msg_key) WHERE past.msg_value IS NOT NULL
"""


def key_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the keyed log to a changelog of inserts, updates and deletes."""
    changes = change_history(InputTables(spark, data_dir).table("keyed_log"))
    return changes.withColumns(
        {name: utf8_text(F.col(name)) for name in ("msg_key", "old_value", "new_value")}
    )


KEY_CHANGES_SQL = f"""
WITH compared AS (
    SELECT *, lag(msg_value) OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset) AS before
    FROM (SELECT DISTINCT * FROM keyed_log WHERE msg_key IS NOT NULL)
)
SELECT topic, msg_partition, msg_offset, msg_timestamp, {text("msg_key")} AS msg_key,
    CASE WHEN before IS NULL THEN 'insert' WHEN msg_value IS NULL THEN 'delete' ELSE 'update' END AS change,
    {text("before")} AS old_value, {text("msg_value")} AS new_value,
    lead(msg_offset) OVER (PARTITION BY topic, msg_partition, compared.msg_key ORDER BY msg_offset) AS until_offset
FROM compared WHERE before IS DISTINCT FROM msg_value
"""


def views_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical pageview to the visitor's profile as of the view's timestamp."""
    inputs = InputTables(spark, data_dir)
    return with_profile_as_of(
        inputs.table("pageview_history"),
        inputs.log("keyed_log").read_topic(PROFILES_TOPIC),
    )


PROFILES_AS_OF_SQL = f"""
WITH updates AS (
    FROM keyed_log WHERE topic = 'pageviews-compacted'
    QUALIFY row_number() OVER (PARTITION BY msg_key, msg_timestamp ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT viewtime, userid, pageid, ts, {text("msg_value")} AS profile
FROM pageview_history ASOF LEFT JOIN updates ON encode(userid) = msg_key AND ts >= msg_timestamp
"""
