"""Traffic metrics updated incrementally from a stream of pageviews.

A watermark would silently drop late views, and a state store without one grows unbounded. So these jobs aggregate
each micro-batch and upsert it into a table partitioned by day, rewriting only the affected partitions.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.functions.times import HOUR
from logwharf.operators.counting import hourly_page_counts
from logwharf.operators.records import to_pageview_rows
from logwharf.operators.visits import (
    SESSION_TIMEOUT,
    aggregate_activity_spans,
    sessionize_spans,
)
from logwharf.schemas import PAGEVIEW_ROW_SCHEMA
from logwharf.session import cached
from logwharf.sinks.keyed_table import KeyedTable, MergeRule, open_table
from logwharf.sinks.micro_batches import (
    DecodeFn,
    StreamJob,
    StreamSettings,
    commit_each_batch,
)
from logwharf.sinks.table import Table, by_day
from logwharf.sinks.targets import append_to
from logwharf.small_tables import create_local_df
from logwharf.sources.payloads import PayloadFormat
from logwharf.sources.topics import Log

_HOURLY_COUNTS_MERGE_RULE = MergeRule(["hour_start", "pageid"], totals={"count": "sum"})
_ACTIVITY_SPANS_MERGE_RULE = MergeRule(
    ["userid", "period"], totals={"first_ts": "min", "last_ts": "max", "views": "sum"}
)


def count_pages_hourly(
    log: Log, topic: str, path: str, payloads: PayloadFormat, settings: StreamSettings
) -> StreamJob:
    """Maintain a table of a topic's view counts per hour and page, updating past hours when views arrive late."""
    table = KeyedTable(log.spark, path, _HOURLY_COUNTS_MERGE_RULE, by_day("hour_start"))

    def upsert_counts(batch_df: DataFrame, progress: dict) -> None:
        table.upsert(
            hourly_page_counts(to_pageview_rows(payloads.decode(batch_df, topic))),
            progress,
        )

    return StreamJob(
        commit_each_batch(log.stream_topic(topic), table, upsert_counts, settings)
    )


def track_sessions(
    df: DataFrame,
    path: str,
    settings: StreamSettings,
    session_timeout: timedelta = SESSION_TIMEOUT,
    decode: DecodeFn | None = None,
) -> StreamJob:
    """Maintain the per-user activity spans used by ``read_sessions``. Late views can extend a span.

    ``df`` holds pageviews, or raw records that ``decode`` converts to pageviews in each micro-batch.
    """
    table = KeyedTable(
        df.sparkSession, path, _ACTIVITY_SPANS_MERGE_RULE, by_day("period")
    )
    idle_seconds = session_timeout.total_seconds()
    if table.progress.get("idle_seconds", idle_seconds) != idle_seconds:
        raise ValueError(f"the sessions at {path} were tracked with another idle limit")

    def upsert_spans(batch_df: DataFrame, progress: dict) -> None:
        views_df = decode(batch_df) if decode else batch_df
        table.upsert(
            aggregate_activity_spans(views_df, session_timeout),
            {**progress, "idle_seconds": idle_seconds},
        )

    return StreamJob(
        commit_each_batch(
            df if decode else df.select("userid", "ts"), table, upsert_spans, settings
        )
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Return all sessions, including open ones, as of the latest ``track_sessions`` micro-batch."""
    table = open_table(spark, path)
    return sessionize_spans(
        table.read(), timedelta(seconds=table.progress["idle_seconds"])
    )


class FinalHourlyCounts:
    """Finalized view counts per hour and page, appended once to ``<path>/published`` and never updated.

    The topic is ingested in deliveries, each covering all records that arrived by a given time. An hour closes with
    the first delivery at least ``grace`` after it ends, so lateness does not depend on files, micro-batches or
    producer clocks. Late views for a closed hour go to ``<path>/late``. Only open hours are kept as state.
    """

    def __init__(
        self, spark: SparkSession, path: str, grace: timedelta = timedelta(minutes=10)
    ):
        self._published = Table(spark, f"{path}/published", by_day("hour_start"))
        self._open = Table(spark, f"{path}/open")
        self._late = Table(spark, f"{path}/late")
        self._no_views = create_local_df(spark, [], PAGEVIEW_ROW_SCHEMA)
        self._grace = grace

    def take_delivery(
        self,
        log: Log,
        topic: str,
        payloads: PayloadFormat,
        settings: StreamSettings,
        delivered_at: datetime,
    ) -> None:
        """Ingest all new records in the topic, then publish the newly closed hours. Safe to retry after a crash."""

        def process_batch(batch_df: DataFrame, progress: dict) -> None:
            with cached(to_pageview_rows(payloads.decode(batch_df, topic))) as views_df:
                if not progress.items() <= self._late.progress.items():
                    append_to(
                        self._late,
                        views_df.where(self._is_closed("ts")).hint("rebalance"),
                        progress,
                    )
                append_to(
                    self._open,
                    hourly_page_counts(views_df.where(~self._is_closed("ts"))),
                    progress,
                )

        StreamJob(
            commit_each_batch(
                log.stream_topic(topic),
                self._open,
                process_batch,
                replace(settings, drain=True),
            )
        ).wait()
        self._close_before(
            int((delivered_at - self._grace).timestamp() // HOUR.seconds) * HOUR.seconds
        )

    def published(self) -> DataFrame:
        """Return the final counts for closed hours."""
        return (
            self._published.read()
            if self._published.exists()
            else hourly_page_counts(self._no_views)
        )

    def pending(self) -> DataFrame:
        """Return the running counts for hours that are still open."""
        partial_counts_df = (
            self._open.read()
            if self._open.exists()
            else hourly_page_counts(self._no_views)
        )
        return _HOURLY_COUNTS_MERGE_RULE.apply(
            partial_counts_df.where(~self._is_closed("hour_start"))
        )

    def late(self) -> DataFrame:
        """Return the views that arrived after their hour closed."""
        return self._late.read() if self._late.exists() else self._no_views

    def by_outcome(self) -> DataFrame:
        """Return all view counts so far per hour, page and ``outcome`` (published, pending or late)."""
        outcome_dfs = {
            "published": self.published(),
            "pending": self.pending(),
            "late": hourly_page_counts(self.late()),
        }
        published_df, pending_df, late_df = (
            df.withColumn("outcome", F.lit(name)) for name, df in outcome_dfs.items()
        )
        return published_df.union(pending_df).union(late_df)

    def _is_closed(self, column: str) -> Column:
        closed_before = self._published.progress.get("closed_before")
        return (
            F.lit(False)
            if closed_before is None
            else F.unix_seconds(column) < closed_before
        )

    def _close_before(self, epoch_seconds: int) -> None:
        """Publish the hours before the cutoff and evict them from the state.

        The cutoff is committed with the published rows, so a crash before eviction causes no duplicates.
        """
        if epoch_seconds > self._published.progress.get(
            "closed_before", epoch_seconds - 1
        ):
            closed_df = self.pending().where(
                F.unix_seconds("hour_start") < epoch_seconds
            )
            append_to(self._published, closed_df, {"closed_before": epoch_seconds})
            self._open.overwrite(self.pending())
