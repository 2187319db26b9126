"""Streaming commands that run until stopped or, with ``--drain``, until all available data is processed."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from logwharf.cli import options
from logwharf.cli.options import (
    BASE_PATH,
    QUARANTINE,
    TABLE_PATH,
    TOPIC,
    argument,
    command,
    build_log,
    build_payload_decoder,
    build_stream_settings,
    build_append_target,
)
from logwharf.operators.records import to_pageview_rows
from logwharf.schemas import POSITION_COLUMNS
from logwharf.sinks.micro_batches import DecodeFn
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.lines import stream_lines
from logwharf.sources.payloads import FramedAvro, PlainAvro
from logwharf.streaming import landing, orders, publishing, traffic, word_counts

_RAW_STREAM_OPTIONS = (options.log_options, options.stream_options)
_DECODED_STREAM_OPTIONS = (*_RAW_STREAM_OPTIONS, options.payload_options)
_LINE_STREAM_OPTIONS = (
    argument("source", help="socket://host:port, or a folder of files"),
    TABLE_PATH,
    argument("--format", choices=["text", "parquet"], default="text"),
    options.stream_options,
)
_QUIET = argument("--quiet", action="store_true", help="print no preview")
_NEW_TOPIC_OPTIONS = (
    argument("new_topic"),
    BASE_PATH,
    argument("--partitions", type=int, required=True),
)


@command(
    TOPIC,
    BASE_PATH,
    *_DECODED_STREAM_OPTIONS,
    QUARANTINE,
    argument("--keys", nargs="+", default=POSITION_COLUMNS),
    argument("--ordering", nargs="+", default=landing.LOG_ORDER),
    argument(
        "--later-batch-wins",
        action="store_true",
        help="let the ordering decide only within a batch",
    ),
    argument("--format", choices=["parquet", "hudi"], default="parquet"),
)
def stream_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's records, with values as JSON, into a keyed table named after the topic."""
    landing.ingest_upsert(
        build_log(spark, args),
        args.topic,
        args.base_path,
        build_payload_decoder(args),
        build_stream_settings(args),
        keys=args.keys,
        ordering=args.ordering,
        later_batch_wins=args.later_batch_wins,
        quarantine=args.quarantine,
        table_format=args.format,
    ).wait()


@command(
    argument("topics", nargs="*"),
    *_DECODED_STREAM_OPTIONS,
    options.target_options,
    QUARANTINE,
)
def stream_append(spark: SparkSession, args: Namespace) -> None:
    """Append records from the topics, with values as JSON, to a single partitioned table."""
    log = build_log(spark, args)
    target = build_append_target(spark, args, "msg_timestamp")
    landing.ingest_append(
        log,
        args.topics,
        target,
        build_payload_decoder(args),
        build_stream_settings(args),
        args.quarantine,
    ).wait()


@command(TOPIC, *_DECODED_STREAM_OPTIONS, options.target_options, QUARANTINE)
def stream_pageviews(spark: SparkSession, args: Namespace) -> None:
    """Append a topic to the typed pageview table."""
    log = build_log(spark, args)
    target = build_append_target(spark, args, "ts")
    landing.ingest_pageviews(
        log,
        args.topic,
        target,
        build_payload_decoder(args),
        build_stream_settings(args),
        args.quarantine,
    ).wait()


@command(
    TOPIC,
    *_RAW_STREAM_OPTIONS,
    options.REGISTRY,
    options.target_options,
    QUARANTINE,
    argument("--reader-version", type=int),
)
def stream_typed(spark: SparkSession, args: Namespace) -> None:
    """Append a topic using a fixed reader schema version; restart with a newer version to evolve the table schema."""
    log = build_log(spark, args)
    target = build_append_target(spark, args, "msg_timestamp")
    decoder = FramedAvro(args.registry)
    settings = build_stream_settings(args)
    landing.ingest_versioned(
        log, args.topic, target, decoder, settings, args.reader_version, args.quarantine
    ).wait()


@command(TOPIC, TABLE_PATH, *_DECODED_STREAM_OPTIONS, QUARANTINE)
def stream_distinct(spark: SparkSession, args: Namespace) -> None:
    """Append deduplicated pageviews, dropping redeliveries and retries."""
    decoded = build_payload_decoder(args).decode(
        build_log(spark, args).stream_topic(args.topic), args.topic
    )
    landing.land_each_view_once(
        decoded, args.table_path, build_stream_settings(args), args.quarantine
    ).wait()


@command(TOPIC, TABLE_PATH, *_RAW_STREAM_OPTIONS)
def stream_compacted(spark: SparkSession, args: Namespace) -> None:
    """Mirror a compacted topic in a keyed table."""
    records_df = build_log(spark, args).stream_topic(args.topic)
    landing.mirror_compacted(
        records_df, args.table_path, build_stream_settings(args)
    ).wait()


@command(TOPIC, *_NEW_TOPIC_OPTIONS, *_DECODED_STREAM_OPTIONS, QUARANTINE)
def stream_republish(spark: SparkSession, args: Namespace) -> None:
    """Publish a topic's records to another topic as JSON."""
    log = build_log(spark, args)
    target = _build_output_topic(spark, args)
    decoder = build_payload_decoder(args)
    publishing.republish_as_json(
        log, args.topic, target, decoder, build_stream_settings(args), args.quarantine
    ).wait()


@command(TOPIC, *_NEW_TOPIC_OPTIONS, *_DECODED_STREAM_OPTIONS)
def stream_page_counts(spark: SparkSession, args: Namespace) -> None:
    """Publish running view counts per page to another topic."""
    log = build_log(spark, args)
    target = _build_output_topic(spark, args)
    publishing.publish_page_counts(
        log,
        args.topic,
        target,
        build_payload_decoder(args),
        build_stream_settings(args),
    ).wait()


@command(TOPIC, TABLE_PATH, *_DECODED_STREAM_OPTIONS)
def stream_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly view counts per page."""
    log = build_log(spark, args)
    decoder = build_payload_decoder(args)
    traffic.count_pages_hourly(
        log, args.topic, args.table_path, decoder, build_stream_settings(args)
    ).wait()


@command(
    TOPIC,
    TABLE_PATH,
    *_DECODED_STREAM_OPTIONS,
    argument("--grace-minutes", type=float, default=10),
    argument(
        "--delivered-at",
        type=datetime.fromisoformat,
        help="time of this delivery, with a zone (default: now)",
    ),
)
def stream_final_counts(spark: SparkSession, args: Namespace) -> None:
    """Process available records, finalize counts for closed hourly windows, store late views separately, and exit."""
    hourly_counts = traffic.FinalHourlyCounts(
        spark, args.table_path, timedelta(minutes=args.grace_minutes)
    )
    log = build_log(spark, args)
    delivered_at = args.delivered_at or datetime.now(UTC)
    hourly_counts.take_delivery(
        log,
        args.topic,
        build_payload_decoder(args),
        build_stream_settings(args),
        delivered_at,
    )


@command(
    TOPIC,
    TABLE_PATH,
    *_DECODED_STREAM_OPTIONS,
    argument("--idle-minutes", type=float, default=30),
)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track visitor activity for sessionization."""
    records_df = build_log(spark, args).stream_topic(args.topic)
    session_gap = timedelta(minutes=args.idle_minutes)
    traffic.track_sessions(
        records_df,
        args.table_path,
        build_stream_settings(args),
        session_gap,
        _build_pageview_decoder(args),
    ).wait()


@command(TOPIC, argument("profile_topic"), TABLE_PATH, *_DECODED_STREAM_OPTIONS)
def stream_enriched(spark: SparkSession, args: Namespace) -> None:
    """Append pageviews enriched with visitor profiles from a keyed topic."""
    log = build_log(spark, args)
    records_df = log.stream_topic(args.topic)
    profiles_df = log.read_topic(args.profile_topic)
    landing.enrich_views(
        records_df,
        profiles_df,
        args.table_path,
        build_stream_settings(args),
        _build_pageview_decoder(args),
    ).wait()


@command(TOPIC, TABLE_PATH, *_DECODED_STREAM_OPTIONS, QUARANTINE)
def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily revenue per product from a topic of order change events."""
    source = orders.TopicSource(
        build_log(spark, args), args.topic, build_payload_decoder(args)
    )
    orders.OrderRevenue(spark, args.table_path).start(
        source, build_stream_settings(args), args.quarantine
    ).wait()


@command(
    TOPIC,
    argument("view_topic", help="topic of unframed pageviews"),
    TABLE_PATH,
    *_DECODED_STREAM_OPTIONS,
    QUARANTINE,
)
def stream_attribution(spark: SparkSession, args: Namespace) -> None:
    """Attribute each placed order to the visitor's last pageview in the preceding 30 minutes."""
    log = build_log(spark, args)
    sources = orders.TopicSource(log, args.view_topic, PlainAvro()), orders.TopicSource(
        log, args.topic, build_payload_decoder(args)
    )
    orders.CheckoutAttribution(spark, args.table_path).start(
        *sources, build_stream_settings(args), args.quarantine
    ).wait()


@command(*_LINE_STREAM_OPTIONS, _QUIET)
def count_words(spark: SparkSession, args: Namespace) -> None:
    """Maintain cumulative word counts for a stream of lines."""
    lines_df = stream_lines(spark, args.source, args.format)
    word_counts.count_words_cumulatively(
        lines_df, args.table_path, build_stream_settings(args), not args.quiet
    ).wait()


@command(
    *_LINE_STREAM_OPTIONS,
    _QUIET,
    argument("--seconds", type=float, default=1, help="length of a batch"),
)
def count_words_per_batch(spark: SparkSession, args: Namespace) -> None:
    """Count words independently for each batch interval."""
    lines_df = stream_lines(spark, args.source, args.format)
    interval = timedelta(seconds=args.seconds)
    word_counts.count_words_per_batch(
        lines_df, args.table_path, build_stream_settings(args), interval, not args.quiet
    ).wait()


@command(
    *_LINE_STREAM_OPTIONS,
    argument("--minutes", type=float, default=10),
    argument("--slide-minutes", type=float, default=5),
)
def count_words_per_window(spark: SparkSession, args: Namespace) -> None:
    """Count words over sliding windows."""
    lines_df = stream_lines(spark, args.source, args.format)
    window_duration = timedelta(minutes=args.minutes)
    slide_duration = timedelta(minutes=args.slide_minutes)
    word_counts.count_words_per_window(
        lines_df,
        args.table_path,
        build_stream_settings(args),
        window_duration,
        slide_duration,
    ).wait()


def _build_pageview_decoder(args: Namespace) -> DecodeFn:
    decoder = build_payload_decoder(args)
    return lambda records_df: to_pageview_rows(decoder.decode(records_df, args.topic))


def _build_output_topic(spark: SparkSession, args: Namespace) -> TopicLog:
    return TopicLog(spark, args.base_path, args.new_topic, args.partitions)


COMMANDS = [
    stream_upsert,
    stream_append,
    stream_pageviews,
    stream_typed,
    stream_distinct,
    stream_compacted,
    stream_republish,
    stream_page_counts,
    stream_hourly_counts,
    stream_final_counts,
    stream_sessions,
    stream_enriched,
    stream_revenue,
    stream_attribution,
    count_words,
    count_words_per_batch,
    count_words_per_window,
]
