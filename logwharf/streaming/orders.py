"""Streaming jobs over an orders topic. An invalid value fails the job unless a ``quarantine_path`` is given.

Each job maintains several tables under its path. A micro-batch takes effect when it is committed to the primary table.
The other tables are derived from it and are brought up to date after each batch and on startup.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.functions.times import to_micros, steps_since_epoch
from logwharf.operators.joins import look_up
from logwharf.operators.keyed import latest_by_key, drop_null_keys
from logwharf.operators.orders import (
    REVENUE_GROUP_KEYS,
    attribute_checkouts,
    order_state,
    revenue_changes,
)
from logwharf.scratch import materialized
from logwharf.sinks.keyed_table import KeyedTable, MergeRule
from logwharf.sinks.micro_batches import StreamJob, StreamSettings, commit_each_batch
from logwharf.sinks.quarantine import screened
from logwharf.sinks.table import Table, by_day, partition_by_offset_range
from logwharf.sinks.targets import append_to
from logwharf.sources.payloads import PayloadFormat
from logwharf.sources.topics import Log

_ORDER_KEY_COLUMNS = ["msg_partition", "msg_key"]
_PARTITION_OFFSET_COLUMNS = ["msg_partition", "msg_offset"]


@dataclass(frozen=True)
class TopicSource:
    """A topic, the log to read it from and its payload format."""

    log: Log
    topic: str
    payloads: PayloadFormat

    def decode(self, records_df: DataFrame) -> DataFrame:
        return self.payloads.decode(
            records_df.where(F.col("topic") == self.topic), self.topic
        )


class OrderRevenue:
    """Daily revenue by status and product, aggregated over the current state of every order.

    The record with the highest offset holds an order's full state, and a tombstone deletes it. Each batch retracts the
    previous contribution of the orders it updates, so duplicates, arrival order and batch boundaries do not matter.
    """

    def __init__(self, spark: SparkSession, path: str):
        aggregations = dict.fromkeys(["orders", "units", "revenue"], "sum")
        self._changes = Table(spark, f"{path}/last_changes")
        self._orders = KeyedTable(
            spark, f"{path}/orders", MergeRule(_ORDER_KEY_COLUMNS, ["msg_offset"])
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", MergeRule(REVENUE_GROUP_KEYS, totals=aggregations)
        )

    def start(
        self,
        source: TopicSource,
        settings: StreamSettings,
        quarantine_path: str | None = None,
    ) -> StreamJob:
        def process_batch(batch_df: DataFrame, progress: dict) -> None:
            with screened(source.decode(batch_df), quarantine_path) as (
                valid_df,
                quarantine_progress,
            ):
                states_df = drop_null_keys(valid_df).select(
                    *_ORDER_KEY_COLUMNS,
                    "msg_offset",
                    order_state(F.col("record")).alias("state"),
                )
                with materialized(
                    latest_by_key(states_df, _ORDER_KEY_COLUMNS, ["msg_offset"])
                ) as latest_df:
                    self._changes.overwrite(
                        self._newer_than_stored(latest_df),
                        progress | quarantine_progress,
                    )
            self._catch_up()

        self._catch_up()
        return StreamJob(
            commit_each_batch(
                source.log.stream_topic(source.topic),
                self._changes,
                process_batch,
                settings,
            )
        )

    def read(self) -> DataFrame:
        """Return the totals for groups that currently have at least one order item."""
        return self._totals.read().where("orders > 0")

    def _newer_than_stored(self, latest_df: DataFrame) -> DataFrame:
        if not self._orders.exists():
            return latest_df.withColumn(
                "old_state", F.lit(None).cast(latest_df.schema["state"].dataType)
            )
        joined_df = latest_df.join(
            self._orders.read_keys(latest_df).toDF(
                *_ORDER_KEY_COLUMNS, "old_offset", "old_state"
            ),
            _ORDER_KEY_COLUMNS,
            "left",
        )
        return joined_df.where("old_offset IS NULL OR old_offset < msg_offset").drop(
            "old_offset"
        )

    def _catch_up(self) -> None:
        version = self._changes.commit.version
        if self._totals.progress.get("changes", 0) < version:
            self._totals.upsert(
                revenue_changes(self._changes.read()), {"changes": version}
            )
        if self._orders.progress.get("changes", 0) < version:
            self._orders.upsert(
                self._changes.read().drop("old_state"), {"changes": version}
            )


class CheckoutAttribution:
    """Attribute each placed order to the user's page views in the ``lookback`` window, including the last page viewed.

    Views and checkouts are stored partitioned by day, so late data is never dropped. Each batch recomputes the
    checkouts close in time to its records, which corrects for late-arriving views. Records are deduplicated by
    partition and offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: timedelta = timedelta(minutes=30),
    ):
        self._events = Table(spark, f"{path}/events", by_day("moment"))
        self._results = KeyedTable(
            spark,
            f"{path}/checkouts",
            MergeRule(_PARTITION_OFFSET_COLUMNS, ["views"]),
            partition_by_offset_range(),
        )
        self._reach = lookback

    def start(
        self,
        views: TopicSource,
        orders: TopicSource,
        settings: StreamSettings,
        quarantine_path: str | None = None,
    ) -> StreamJob:
        record, null = F.col("record"), F.lit(None)
        view_event = F.when(
            record.isNotNull(),
            F.struct(record.userid, "msg_timestamp", record.pageid, null),
        )
        checkout_event = F.when(
            record.status == "PLACED",
            F.struct(record.userid, record.placed_at, null, record.order_id),
        )

        def to_events(decoded_df: DataFrame, event: Column) -> DataFrame:
            event_schema = "struct<userid: string, moment: timestamp, pageid: string, order_id: bigint>"
            return decoded_df.withColumn("record", event.cast(event_schema)).drop(
                "schema_id"
            )

        def process_batch(batch_df: DataFrame, progress: dict) -> None:
            combined_df = to_events(views.decode(batch_df), view_event).unionByName(
                to_events(orders.decode(batch_df), checkout_event)
            )
            batch_number = self._events.progress.get("batch", 0) + 1
            with screened(combined_df, quarantine_path) as (
                valid_df,
                quarantine_progress,
            ):
                metadata_columns = {
                    "is_view": F.col("topic") == views.topic,
                    "batch": F.lit(batch_number),
                }
                events_df = (
                    valid_df.where(record.isNotNull())
                    .withColumns(metadata_columns)
                    .select(*_PARTITION_OFFSET_COLUMNS, "record.*", *metadata_columns)
                )
                append_to(
                    self._events,
                    events_df,
                    progress | quarantine_progress | {"batch": batch_number},
                )
            self._catch_up()

        self._catch_up()
        stream_df = views.log.stream_topic(views.topic).union(
            orders.log.stream_topic(orders.topic)
        )
        return StreamJob(
            commit_each_batch(stream_df, self._events, process_batch, settings)
        )

    def read(self) -> DataFrame:
        """Return one row per checkout, keyed by partition and offset."""
        return self._results.read()

    def _catch_up(self) -> None:
        last_applied_batch, latest_batch = (
            table.progress.get("batch", 0) for table in (self._results, self._events)
        )
        if last_applied_batch == latest_batch:
            return
        events_df = self._events.read()
        join_keys = ["userid", "period"]
        time_bucket = steps_since_epoch(F.col("moment"), self._reach)
        # A record can affect checkouts in its own time bucket and the next; recomputing them also needs the previous one.
        exploded_df = events_df.where(F.col("batch") > last_applied_batch).withColumn(
            "step", F.explode(F.lit([-1, 0, 1]))
        )
        by_user_bucket = exploded_df.groupBy(
            "userid", (time_bucket + F.col("step")).alias("period")
        )
        with materialized(
            by_user_bucket.agg((F.max("step") >= 0).alias("is_due"))
        ) as buckets_df:
            min_bucket, max_bucket = buckets_df.agg(
                F.zeroifnull(F.min("period")), F.zeroifnull(F.max("period"))
            ).first()
            time_bounds = (
                F.timestamp_micros(F.lit(bucket * to_micros(self._reach)))
                for bucket in (min_bucket, max_bucket + 1)
            )
            in_range_df = (
                events_df.where(F.col("moment").between(*time_bounds))
                .drop("batch")
                .withColumn("period", time_bucket)
            )
            with materialized(
                look_up(in_range_df, buckets_df, join_keys, "inner").distinct()
            ) as matched_df:
                checkouts_df = matched_df.where("is_due AND NOT is_view").select(
                    *_PARTITION_OFFSET_COLUMNS, "order_id", "userid", "moment"
                )
                attributed_df = attribute_checkouts(
                    checkouts_df, matched_df.where("is_view"), self._reach
                )
                self._results.upsert(
                    attributed_df.withColumnRenamed("moment", "placed_at"),
                    {"batch": latest_batch},
                )
