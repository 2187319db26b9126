"""Batch commands that read or write topics once and exit."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.cli import options
from logwharf.cli.options import (
    BASE_PATH,
    QUARANTINE,
    REGISTRY,
    TOPIC,
    argument,
    command,
    log_options,
)
from logwharf.functions.text import utf8_text
from logwharf.jobs.archive import copy_topic, land_all_topics, validate_payloads
from logwharf.jobs.incremental import (
    TABLE_FORMATS,
    IncrementalIngest,
    update_page_counts,
)
from logwharf.jobs.topics import (
    copy_with_partitions,
    migrate_to_latest_schema,
    produce_lines,
)
from logwharf.operators.decoding import framed_to_json
from logwharf.operators.records import inspect_records
from logwharf.registry import read_registry
from logwharf.sinks.table import Table
from logwharf.sources.files import read_table
from logwharf.sources.lines import read_numbered_lines

_SAVED_OFFSETS = argument(
    "--saved-offsets", help="table of consumer offsets to take over from"
)


@command(
    TOPIC,
    BASE_PATH,
    log_options,
    argument("--output", choices=["table", "hudi", "console"], default="table"),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic's raw records into a table named after the topic."""
    copy_topic(options.build_log(spark, args), args.topic, args.base_path, args.output)


@command(
    TOPIC,
    BASE_PATH,
    log_options,
    options.payload_options,
    QUARANTINE,
    _SAVED_OFFSETS,
    argument(
        "--format",
        choices=TABLE_FORMATS,
        default="committed",
        help="all but the default are catalog tables",
    ),
    argument("--partition-by", help="column by which to slice a new table"),
    argument(
        "--records-per-run",
        type=int,
        help="commit after this many records per partition",
    ),
    argument(
        "--replay-quarantine",
        action="store_true",
        help="afterwards land quarantined records that decode now",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Insert a topic's new records into a typed table and save the offsets with them."""
    job = IncrementalIngest(
        options.build_log(spark, args),
        args.topic,
        args.base_path,
        options.build_payload_decoder(args),
        saved_offsets=_read_saved_offsets(spark, args),
        partition_by=args.partition_by,
        quarantine=args.quarantine,
        table_format=args.format,
    )
    if args.records_per_run is None:
        job.run()
    else:
        job.catch_up(args.records_per_run)
    if args.replay_quarantine:
        job.replay_quarantine()


@command(
    TOPIC, options.TABLE_PATH, log_options, options.payload_options, _SAVED_OFFSETS
)
def count_pages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of per-page counts with a topic's new pageviews."""
    table = Table(spark, args.table_path)
    log = options.build_log(spark, args)
    update_page_counts(
        table,
        log,
        args.topic,
        options.build_payload_decoder(args),
        _read_saved_offsets(spark, args),
    )


@command(BASE_PATH, log_options, REGISTRY, QUARANTINE)
def ingest_all(spark: SparkSession, args: Namespace) -> None:
    """Append each topic in a log to its own typed table."""
    land_all_topics(
        options.build_log(spark, args),
        read_registry(spark, args.registry),
        args.base_path,
        args.quarantine,
    )


@command(argument("topics", nargs="*"), log_options, REGISTRY, QUARANTINE)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Check that every framed value can be decoded with its topic's latest schema."""
    records_df = options.build_log(spark, args).read_topic(*args.topics)
    validate_payloads(records_df, read_registry(spark, args.registry), args.quarantine)


@command(
    TOPIC,
    log_options,
    argument(
        "--registry", help="show framed values as JSON, with the schemas in this table"
    ),
    argument("--rows", type=int, default=20),
)
def inspect(spark: SparkSession, args: Namespace) -> None:
    """Print records with their sizes, partitions and offsets."""
    records_df = options.build_log(spark, args).read_topic(args.topic)
    if args.registry:
        json_df = framed_to_json(
            records_df, read_registry(spark, args.registry), tombstone=None
        )
        preview_df = inspect_records(json_df, F.col("value_json"))
    else:
        preview_df = inspect_records(
            records_df, utf8_text(F.col("msg_value")).alias("value_text")
        )
    preview_df.show(args.rows, truncate=False)


@command(
    argument("lines", help="text file of key:value lines"),
    TOPIC,
    BASE_PATH,
    argument("--delimiter", default=":"),
    argument("--partitions", type=int, default=5),
)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of a file as keyed records; an empty value is a tombstone."""
    produce_lines(
        read_numbered_lines(spark, args.lines),
        args.base_path,
        args.topic,
        args.delimiter,
        args.partitions,
    )


@command(
    TOPIC,
    argument("new_topic"),
    BASE_PATH,
    log_options,
    argument("--partitions", type=int, required=True),
)
def repartition(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic to a new topic with a different partition count."""
    copy_with_partitions(
        options.build_log(spark, args),
        args.topic,
        args.base_path,
        args.new_topic,
        args.partitions,
    )


@command(
    TOPIC,
    argument("path", help="new folder for the migrated log"),
    log_options,
    REGISTRY,
    QUARANTINE,
)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Re-encode all of a topic's records with its latest schema."""
    registry = read_registry(spark, args.registry)
    migrate_to_latest_schema(
        options.build_log(spark, args), args.topic, registry, args.path, args.quarantine
    )


def _read_saved_offsets(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_table(spark, args.saved_offsets) if args.saved_offsets else None


COMMANDS = [
    archive,
    ingest,
    count_pages,
    ingest_all,
    validate,
    inspect,
    produce,
    repartition,
    migrate,
]
