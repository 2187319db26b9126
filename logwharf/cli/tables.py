"""Commands for table inspection, repair and maintenance."""

from argparse import Namespace
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from logwharf.cli import options
from logwharf.cli.options import (
    QUARANTINE,
    TABLE_PATH,
    TOPIC,
    argument,
    command,
    build_log,
    build_payload_decoder,
)
from logwharf.jobs import maintenance
from logwharf.operators.records import decode_key_value_utf8
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.console import write_to_console
from logwharf.sinks.keyed_table import open_table
from logwharf.sinks.table import Table, by_day
from logwharf.sources.files import read_table

_TOPIC_SOURCE_OPTIONS = (options.log_options, options.payload_options, QUARANTINE)


@command(
    argument("path"),
    argument("--format", choices=["parquet", "orc", "committed"], default="parquet"),
    argument(
        "--text",
        action="store_true",
        help="show the keys and values of records as text",
    ),
)
def scan(spark: SparkSession, args: Namespace) -> None:
    """Print the schema and first rows of the table at a path."""
    is_committed = args.format == "committed"
    df = (
        open_table(spark, args.path).read()
        if is_committed
        else read_table(spark, args.path, args.format)
    )
    df.printSchema()
    write_to_console(decode_key_value_utf8(df) if args.text else df)


@command(
    argument(
        "name",
        help="a module and function of logwharf.plans, such as traffic.page_counts",
    ),
    argument("data_dir", help="folder of captured tables"),
    argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of previewing it",
    ),
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report."""
    result_df = resolve_name(f"logwharf.plans.{args.name}")(spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        write_to_console(result_df)


@command(TOPIC, TABLE_PATH, *_TOPIC_SOURCE_OPTIONS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Re-decode a topic and merge it into a landing table by partition and offset."""
    table = Table(spark, args.table_path)
    maintenance.merge_topic(
        table,
        build_log(spark, args),
        args.topic,
        build_payload_decoder(args),
        args.quarantine,
    )


@command(
    TOPIC, argument("day", type=date.fromisoformat), TABLE_PATH, *_TOPIC_SOURCE_OPTIONS
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one UTC day of a landing table with records from its source topic."""
    table = Table(spark, args.table_path)
    maintenance.replace_day(
        table,
        build_log(spark, args),
        args.topic,
        args.day,
        build_payload_decoder(args),
        args.quarantine,
    )


@command(TOPIC, TABLE_PATH, options.log_options)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the pageviews of visitors marked as deleted in a keyed topic."""
    maintenance.erase_visitors(
        Table(spark, args.table_path), build_log(spark, args).read_topic(args.topic)
    )


@command(TOPIC, options.catalog_options, *_TOPIC_SOURCE_OPTIONS)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Drop a landing table from the catalog and reload it from its source topic."""
    target = options.build_catalog_table(spark, args)
    maintenance.reload_table(
        target,
        build_log(spark, args),
        args.topic,
        build_payload_decoder(args),
        args.quarantine,
    )


@command(
    argument("landed", help="Parquet folder of landed records"),
    options.catalog_options,
    QUARANTINE,
)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Parse pageviews from ingested JSON values and append them to the typed pageview table."""
    target = options.build_catalog_table(spark, args)
    maintenance.promote_landed_json(
        read_table(spark, args.landed), target, args.quarantine
    )


@command(
    argument("path", help="Parquet folder"),
    TABLE_PATH,
    argument("--by-day", metavar="COLUMN"),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet dataset to a committed table so that its rows can be repaired there."""
    Table(spark, args.table_path, args.by_day and by_day(args.by_day)).append(
        read_table(spark, args.path)
    )


@command(argument("table"))
def drop_table(spark: SparkSession, args: Namespace) -> None:
    """Remove a table from the catalog."""
    CatalogTable(spark, args.table).drop()


@command(
    argument(
        "table",
        help="folder of a committed table, or with --catalog the name of a catalog table",
    ),
    argument("--catalog", action="store_true"),
    argument("--target-mb", type=int, default=256),
)
def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    table = (
        CatalogTable(spark, args.table)
        if args.catalog
        else open_table(spark, args.table)
    )
    maintenance.merge_files(table, args.target_mb << 20)


@command(TABLE_PATH, argument("--keep-commits", type=int, default=100))
def stale_folders(spark: SparkSession, args: Namespace) -> None:
    """List a committed table's directories that are no longer referenced by recent commits."""
    for folder in open_table(spark, args.table_path).stale_folders(args.keep_commits):
        print(folder)


COMMANDS = [
    scan,
    plan,
    merge,
    backfill,
    erase,
    rebuild,
    promote,
    load,
    drop_table,
    merge_files,
    stale_folders,
]
