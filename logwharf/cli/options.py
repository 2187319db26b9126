"""Shared CLI option groups and factories that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.hudi import HudiTable
from logwharf.sinks.micro_batches import StreamSettings
from logwharf.sinks.table import Table, by_day
from logwharf.sinks.targets import AppendTarget
from logwharf.sources.payloads import FramedAvro, PayloadFormat, PlainAvro
from logwharf.sources.topics import FileLog, KafkaLog, Log

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name from its handler function and its help text from the handler's docstring."""

    run: Action
    options: tuple[Option, ...]

    def register(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that turns a function into a subcommand with the given options."""
    return lambda handler: Command(handler, options)


def argument(*names: str, **kwargs) -> Option:
    """Declare a CLI argument, using the same parameters as ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


TOPIC = argument("topic")
BASE_PATH = argument(
    "base_path", help="folder below which the topic's table is written"
)
TABLE_PATH = argument("table_path", help="folder of a committed table")
REGISTRY = argument(
    "--registry", required=True, help="path of the schema registry table"
)
QUARANTINE = argument(
    "--quarantine", help="store bad records in this folder instead of failing"
)


def log_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--log", help="Parquet file or folder of captured records"
    )
    source_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    parser.add_argument(
        "--kafka-partitions",
        nargs=2,
        action="append",
        default=[],
        metavar=("TOPIC", "COUNT"),
    )


def build_log(spark: SparkSession, args: Namespace) -> Log:
    if args.log:
        return FileLog(spark, args.log)
    partition_counts = {topic: int(count) for topic, count in args.kafka_partitions}
    return KafkaLog(spark, args.kafka, partition_counts, dict(args.kafka_option))


def payload_options(parser: ArgumentParser) -> None:
    encoding_group = parser.add_mutually_exclusive_group()
    encoding_group.add_argument(
        "--registry", help="values are framed, with their schemas in this table"
    )
    encoding_group.add_argument(
        "--schema",
        type=Path,
        help="values are unframed, in this Avro schema (default: pageview)",
    )
    parser.add_argument(
        "--as-written",
        action="store_true",
        help="write frames as JSON in their own schemas",
    )


def build_payload_decoder(args: Namespace) -> PayloadFormat:
    if args.registry:
        return FramedAvro(args.registry, args.as_written)
    return (
        PlainAvro(args.schema.read_text(encoding="utf-8"))
        if args.schema
        else PlainAvro()
    )


def stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder; use it again to resume"
    )
    parser.add_argument(
        "--interval", help="time between micro-batches, such as '10 seconds'"
    )
    parser.add_argument(
        "--drain", action="store_true", help="process what is there now, then exit"
    )


def build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.drain)


def catalog_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="name of the catalog table")
    _add_storage_options(parser)


def build_catalog_table(spark: SparkSession, args: Namespace) -> CatalogTable:
    return CatalogTable(spark, args.table, args.location, args.provider)


def target_options(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", help="name of a catalog table")
    target_group.add_argument(
        "--table-path", help="folder of a committed table, sliced by day"
    )
    target_group.add_argument("--hudi-path", help="folder of a Hudi table")
    _add_storage_options(parser)


def build_append_target(
    spark: SparkSession, args: Namespace, time_column: str
) -> AppendTarget:
    if args.hudi_path:
        return HudiTable(spark, args.hudi_path, [time_column], [time_column])
    return (
        build_catalog_table(spark, args)
        if args.table
        else Table(spark, args.table_path, by_day(time_column))
    )


def _add_storage_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location", help="folder of the catalog table (default: in the warehouse)"
    )
    parser.add_argument(
        "--provider",
        default="parquet",
        help="format of the catalog table, such as iceberg",
    )
