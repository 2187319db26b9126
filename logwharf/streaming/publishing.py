"""Streaming jobs that publish their output to another topic."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.counting import count_by
from logwharf.operators.records import to_landed_records, to_pageview_rows
from logwharf.scratch import materialized
from logwharf.session import cached
from logwharf.sinks.keyed_table import KeyedTable, MergeRule
from logwharf.sinks.micro_batches import StreamJob, StreamSettings, commit_each_batch
from logwharf.sinks.quarantine import screened
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.payloads import PayloadFormat
from logwharf.sources.topics import Log


def publish_page_counts(
    log: Log,
    topic: str,
    target: TopicLog,
    payload_format: PayloadFormat,
    settings: StreamSettings,
) -> StreamJob:
    """After each batch, publish the updated total for every page viewed in it, keyed by page.

    A page always maps to the same partition, so its record with the highest offset holds its current count. The totals
    are stored in a table alongside the topic, so that each batch can be decoded against the current schema registry.
    """
    totals_table = KeyedTable(
        log.spark,
        target.folder.path_of("_totals"),
        MergeRule(["pageid"], totals={"count": "sum"}),
    )

    def publish_batch(batch_df: DataFrame, progress: dict) -> None:
        views_df = to_pageview_rows(payload_format.decode(batch_df, topic)).where(
            F.col("pageid").isNotNull()
        )
        with materialized(count_by(views_df, "pageid")) as batch_counts_df:
            if not progress.items() <= totals_table.progress.items():
                totals_table.upsert(batch_counts_df, progress)
            with cached(totals_table.read_keys(batch_counts_df)) as updated_totals_df:
                records_df = updated_totals_df.select(
                    F.col("pageid").alias("msg_key"),
                    F.col("count").cast("string").alias("msg_value"),
                    F.date_trunc("millisecond", F.current_timestamp()).alias(
                        "msg_timestamp"
                    ),
                    F.crc32(F.col("pageid").cast("binary")).alias("key_hash"),
                )
                target.publish(records_df, ["key_hash", "msg_key"], progress)

    return StreamJob(
        commit_each_batch(log.stream_topic(topic), target, publish_batch, settings)
    )


def republish_as_json(
    log: Log,
    topic: str,
    target: TopicLog,
    payload_format: PayloadFormat,
    settings: StreamSettings,
    quarantine_path: str | None = None,
) -> StreamJob:
    """Publish each decoded record with a string key and a JSON value, in source order. Tombstones are skipped."""

    def publish_batch(batch_df: DataFrame, progress: dict) -> None:
        decoded_df = payload_format.to_json(
            batch_df.where(F.col("msg_value").isNotNull()), [topic]
        )
        with screened(decoded_df, quarantine_path) as (valid_df, quarantine_progress):
            records_df = to_landed_records(valid_df)
            # Publishing reads the records twice, and screened() only persists the batch when a quarantine path is set.
            with cached(records_df) if quarantine_path is None else nullcontext():
                target.publish(
                    records_df,
                    ["msg_offset", "msg_partition", "topic"],
                    progress | quarantine_progress,
                    repeated=True,
                )

    return StreamJob(
        commit_each_batch(log.stream_topic(topic), target, publish_batch, settings)
    )
