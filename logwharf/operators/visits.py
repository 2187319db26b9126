"""Clickstream analysis: page transitions and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwharf.functions.times import HOUR, floor_time, to_micros, micros_between
from logwharf.operators.ordered import with_previous

SESSION_TIMEOUT = timedelta(minutes=30)


def select_distinct_views(views: DataFrame) -> DataFrame:
    """Return the distinct ``(userid, pageid, ts)`` rows that contain no nulls."""
    not_null_filter = "userid IS NOT NULL AND pageid IS NOT NULL AND ts IS NOT NULL"
    return views.where(not_null_filter).select("userid", "pageid", "ts").distinct()


def with_previous_view(
    views: DataFrame, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Pair each distinct view with the visitor's previous view, if that was at most ``session_timeout`` earlier.

    Views are ordered by timestamp, then page, and split into hourly blocks to limit skew from crawlers.
    """
    hour = floor_time(F.col("ts"), HOUR)
    view = F.struct("pageid", "ts")
    view_pairs = with_previous(
        select_distinct_views(views), ["userid"], ["ts", "pageid"], hour, "before", view
    )
    previous_view = F.when(
        micros_between(F.col("before.ts"), F.col("ts")) <= to_micros(session_timeout),
        F.col("before"),
    )
    return view_pairs.select(
        "userid", previous_view.pageid, previous_view.ts, "pageid", "ts"
    ).toDF("userid", "from_page", "from_ts", "to_page", "to_ts")


def extract_transitions(
    views: DataFrame, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return the ``with_previous_view`` rows that have a previous view, including same-page transitions."""
    return with_previous_view(views, session_timeout).where(
        F.col("from_ts").isNotNull()
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count transitions per ``from_page`` and ``to_page`` as ``moves``."""
    return transitions.groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))


def compute_transition_shares(views: DataFrame) -> DataFrame:
    """Return each page pair's transition count and its ``share`` of all transitions out of ``from_page``."""
    transition_counts = count_transitions(extract_transitions(views))
    outgoing_totals = transition_counts.groupBy("from_page").agg(
        F.sum("moves").alias("outgoing")
    )
    return transition_counts.join(outgoing_totals, "from_page").selectExpr(
        "from_page", "to_page", "moves", "moves / outgoing AS share"
    )


def aggregate_activity_spans(
    views: DataFrame, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Aggregate each visitor's views per ``period``, a tumbling window of length ``session_timeout``.

    Views in one period always share a session, so sessionization needs only the first timestamp, last
    timestamp and count. Spans from different batches can be merged with min, max and sum.
    """
    return (
        views.dropna(subset=["userid", "ts"])
        .groupBy("userid", floor_time(F.col("ts"), session_timeout).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("views"),
        )
    )


def sessionize_spans(
    spans: DataFrame, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Merge spans from ``aggregate_activity_spans`` that are at most ``session_timeout`` apart into sessions.

    A visitor has at most one span per period, so the window partition grows with time rather than view count.
    """
    visitor_window = Window.partitionBy("userid").orderBy("period")
    is_same_session = micros_between(
        F.lag("last_ts").over(visitor_window), F.col("first_ts")
    ) <= to_micros(session_timeout)
    return (
        spans.withColumn("opens", ~F.coalesce(is_same_session, F.lit(False)))
        .withColumn("session", F.count_if("opens").over(visitor_window))
        .groupBy("userid", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("views").alias("views"),
        )
        .drop("session")
    )
