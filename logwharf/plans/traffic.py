"""Exact and approximate traffic metrics computed from the encoded topic and the pageview history table."""

from pyspark.sql import DataFrame, SparkSession

from logwharf.jobs.incremental import initialize_page_counts, update_page_counts
from logwharf.operators import sketches
from logwharf.operators.counting import count_by, top_pages_per_day
from logwharf.operators.keyed import compact
from logwharf.operators.records import to_pageview_rows, decode_key_value_utf8
from logwharf.operators.visits import compute_transition_shares
from logwharf.plans.inputs import PAGEVIEWS_TOPIC, InputTables, Workspace
from logwharf.plans.sql_parts import (
    PAST_SAVED_OFFSET_PREDICATE,
    FRAMED_LOG_CTE,
    crc32_sql,
)
from logwharf.schemas import DECLARED_TOPICS
from logwharf.sinks.folders import bulk_append
from logwharf.sinks.keyed_table import open_table
from logwharf.sinks.table import Table
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.files import read_table
from logwharf.streaming.publishing import publish_page_counts
from logwharf.streaming.traffic import count_pages_hourly, read_sessions, track_sessions

COUNTS_TOPIC = "pageviews-count"


def _read_topic_pageviews(inputs: InputTables) -> DataFrame:
    return to_pageview_rows(
        inputs.framed_avro().decode(
            inputs.log("framed_log").read_topic(PAGEVIEWS_TOPIC), PAGEVIEWS_TOPIC
        )
    )


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page directly from the encoded topic."""
    return count_by(_read_topic_pageviews(InputTables(spark, data_dir)), "pageid")


PAGE_COUNTS_SQL = (
    f"{FRAMED_LOG_CTE} SELECT pageid, count(*) AS count FROM views GROUP BY ALL"
)


def page_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize page counts from history, update them from the saved offsets, and compare the old and new counts."""
    inputs = InputTables(spark, data_dir)
    table = Table(spark, Workspace(spark, "page_counts").table_path)
    initialize_page_counts(table, inputs.table("pageview_history"))
    previous_counts_df = table.read().withColumnRenamed("count", "previous")
    update_page_counts(
        table,
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        inputs.framed_avro(),
        inputs.table("saved_offsets"),
    )
    comparison_df = (
        table.read().join(previous_counts_df, "pageid", "left").fillna({"previous": 0})
    )
    return comparison_df.selectExpr(
        "pageid", "previous", "count - previous AS added", "count"
    )


UPDATED_PAGE_COUNTS_SQL = f"""{FRAMED_LOG_CTE}
SELECT pageid, count(*) FILTER (NOT is_new) AS previous, count(*) FILTER (is_new) AS added, count(*) AS count
FROM (
    SELECT pageid, false AS is_new FROM pageview_history WHERE pageid IS NOT NULL
    UNION ALL
    SELECT pageid, true FROM views AS log WHERE {PAST_SAVED_OFFSET_PREDICATE}
) GROUP BY ALL
"""


def stream_page_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running page counts to the counts topic and return the latest record for each page."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "count_topic")
    target = TopicLog(
        spark, workspace.base_path, COUNTS_TOPIC, DECLARED_TOPICS[COUNTS_TOPIC]
    )
    publish_page_counts(
        inputs.log("framed_log"),
        PAGEVIEWS_TOPIC,
        target,
        inputs.framed_avro(),
        workspace.until_drained,
    ).wait()
    return decode_key_value_utf8(compact(target.read())).selectExpr(
        "msg_key AS key", "msg_value AS value", "msg_partition"
    )


PUBLISHED_COUNTS_SQL = f"""{FRAMED_LOG_CTE}
SELECT *, ({crc32_sql("encode(key)")} % 3)::INT AS msg_partition
FROM (SELECT pageid AS key, count(*)::VARCHAR AS value FROM views GROUP BY ALL)
"""


def stream_hourly_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the encoded topic into a table of view counts per hour and page, and return its rows."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "hourly_counts")
    log = inputs.log("framed_log")
    decoder = inputs.framed_avro()
    count_pages_hourly(
        log, PAGEVIEWS_TOPIC, workspace.table_path, decoder, workspace.until_drained
    ).wait()
    return open_table(spark, workspace.table_path).read()


HOURLY_PAGE_COUNTS_SQL = f"""{FRAMED_LOG_CTE}
SELECT to_timestamp(floor(epoch(msg_timestamp) / 3600) * 3600) AS hour_start, pageid, count(*) AS count
FROM views GROUP BY ALL
"""


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of the pageview history. A session ends after more than 30 minutes of inactivity."""
    workspace = Workspace(spark, "sessions")
    track_sessions(
        InputTables(spark, data_dir).stream("pageview_history"),
        workspace.table_path,
        workspace.until_drained,
    ).wait()
    return read_sessions(spark, workspace.table_path)


SESSIONS_SQL = """
WITH marked AS (
    SELECT userid, ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY userid ORDER BY ts)) > 1800e6 AS opens
    FROM pageview_history WHERE userid IS NOT NULL AND ts IS NOT NULL
), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM marked)
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS views FROM numbered GROUP BY userid, visit
"""


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day in the pageview history."""
    return top_pages_per_day(
        InputTables(spark, data_dir).table("pageview_history"), count=10
    )


TOP_PAGES_SQL = """
WITH daily AS (
    SELECT timezone('UTC', ts)::DATE AS view_date, pageid, count(*) AS views, count(DISTINCT userid) AS visitors
    FROM pageview_history WHERE pageid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT view_date, (row_number() OVER (PARTITION BY view_date ORDER BY views DESC, pageid))::INT AS place,
    pageid, views, visitors
FROM daily QUALIFY place <= 10
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each page-to-page transition."""
    return compute_transition_shares(
        InputTables(spark, data_dir).table("pageview_history")
    )


TRANSITIONS_SQL = """
WITH steps AS (
    SELECT pageid AS from_page, lead(pageid) OVER in_time AS to_page
    FROM (SELECT DISTINCT userid, pageid, ts FROM pageview_history WHERE COLUMNS('userid|pageid|ts') IS NOT NULL)
    WINDOW in_time AS (PARTITION BY userid ORDER BY ts, pageid)
    QUALIFY epoch_us(lead(ts) OVER in_time) - epoch_us(ts) <= 1800e6
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page
"""


def approx_visitors_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and estimate unique visitors per page directly from the encoded topic."""
    return sketches.estimate_visitors_per_page(
        _read_topic_pageviews(InputTables(spark, data_dir))
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a visitor sketch per page and day, and estimate rolling seven-day visitors from the sketches alone."""
    path = Workspace(spark, "visitor_sketches").table_path
    bulk_append(
        sketches.build_daily_visitor_sketches(
            InputTables(spark, data_dir).table("pageview_history")
        ),
        path,
    )
    return sketches.estimate_rolling_visitors(
        read_table(spark, path), days=7
    ).withColumnRenamed("visitors", "visitors_7d")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between a pageview's event time and its record timestamp."""
    return sketches.estimate_daily_delay_quantiles(
        InputTables(spark, data_dir).table("pageview_history")
    )
