"""Incremental batch jobs that process the records added to a topic since their last run.

Offsets are committed atomically with the corresponding rows. A failed run leaves both unchanged,
so a retry neither loses nor duplicates records.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.operators.counting import count_by
from logwharf.operators.joins import look_up
from logwharf.operators.offsets import (
    Offsets,
    count_distinct_offsets,
    build_offset_bitmaps,
)
from logwharf.operators.ordered import block_id, with_row_number
from logwharf.operators.records import flatten_with_source_position
from logwharf.schemas import get_consumer_group, get_table_name, get_table_path
from logwharf.scratch import materialized
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.folders import partition_value_sql
from logwharf.sinks.hudi import HudiTable
from logwharf.sinks.quarantine import (
    QUARANTINE_PROGRESS_KEY,
    read_rejected_for_commits,
    publish_staged_rejects,
    screened,
)
from logwharf.sinks.table import Table
from logwharf.sinks.targets import AppendTarget, append_to
from logwharf.small_tables import collect_metadata
from logwharf.sources.payloads import PayloadFormat
from logwharf.sources.topics import Log

TABLE_FORMATS = ("committed", "parquet", "orc", "iceberg", "hudi")

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]
_RUN_REPORT_SCHEMA = "msg_partition int, records bigint, first_offset bigint, next_offset bigint, rows_read bigint, rows_landed bigint"


def get_resume_offsets(
    table: AppendTarget, topic: str, saved_offsets: DataFrame | None = None
) -> dict[int, int]:
    """Return each partition's resume offset: the greater of the table's offset and its consumer group's."""
    offsets = dict(table.progress.get("next_offsets", []))
    if saved_offsets is not None:
        group_offsets_df = saved_offsets.where(
            (F.col("consumer_group") == get_consumer_group(topic))
            & (F.col("topic") == topic)
        )
        for partition, offset in collect_metadata(
            group_offsets_df.select("msg_partition", "next_offset"), "saved offsets"
        ):
            offsets[partition] = max(offset, offsets.get(partition, offset))
    return offsets


class IncrementalIngest:
    """Appends a topic's new records, as typed columns with partition and offset, to the table named after it.

    Records are not deduplicated. Offsets also advance past tombstones and quarantined records. ``saved_offsets``
    lets the job resume from its consumer group's offsets. Every ``table_format`` except "committed", the library's
    native format, registers a table in ``database`` (default: the current one) that SQL can query by name.
    """

    def __init__(
        self,
        log: Log,
        topic: str,
        base_path: str,
        payload_format: PayloadFormat,
        *,
        saved_offsets: DataFrame | None = None,
        partition_by: str | None = None,
        quarantine: str | None = None,
        table_format: str = "committed",
        database: str | None = None,
    ):
        self.table = _build_topic_table(
            log.spark, topic, base_path, table_format, partition_by, database
        )
        publish_staged_rejects(log.spark, self.table.progress)
        self.offsets = get_resume_offsets(self.table, topic, saved_offsets)
        self._log = log
        self._topic = topic
        self._payloads = payload_format
        self._partition_by = partition_by
        self._quarantine = quarantine

    def run(self, end_offsets: Offsets | None = None) -> None:
        """Ingest all new records, or only those before ``end_offsets``, in one commit.

        An offset-only scan pins the run's range first, so records that arrive during the run cannot change it.
        """
        offset_bounds = [
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        ]
        bitmaps_df = build_offset_bitmaps(
            self._backlog(end_offsets),
            ["msg_partition"],
            *offset_bounds,
            F.count("*").alias("rows"),
        )
        ranges_df = bitmaps_df.groupBy("msg_partition").agg(
            *_partition_range_aggregates(
                count_distinct_offsets(), "first", "last", "rows"
            )
        )
        self._land(
            [row.asDict() for row in collect_metadata(ranges_df, "partitions")], {}
        )

    def largest_backlog(self) -> int:
        """Return the largest number of pending records in any partition."""
        backlogs_df = (
            build_offset_bitmaps(self._backlog(), ["msg_partition"])
            .groupBy("msg_partition")
            .agg(count_distinct_offsets())
        )
        return max(
            (
                record_count
                for _, record_count in collect_metadata(backlogs_df, "partitions")
            ),
            default=0,
        )

    def catch_up(
        self, records_per_run: int | None = None, max_runs: int | None = None
    ) -> None:
        """Process the current backlog in runs of at most ``records_per_run`` records per partition.

        One pass over the offsets computes all run boundaries. The job can stop after any run: the run size is
        committed with the offsets, so a later call that omits it splits the remainder at the same boundaries.
        """
        if records_per_run is None:
            records_per_run = self.table.progress.get("records_per_run", 0)
        if records_per_run < 1:
            raise ValueError("a run must take at least one record")
        offset = F.col("msg_offset")
        offset_counts_df = count_by(self._backlog(), "msg_partition", offset)
        ranges_df = (
            with_row_number(
                offset_counts_df, ["msg_partition"], [offset], block_id(offset), "rank"
            )
            .groupBy(F.expr(f"rank DIV {records_per_run:d} AS run"), "msg_partition")
            .agg(
                *_partition_range_aggregates(
                    F.count("*"), "msg_offset", "msg_offset", "count"
                )
            )
        )
        ranges_by_run = defaultdict(list)
        for row in collect_metadata(
            ranges_df, "partition runs; allow more records per run"
        ):
            ranges_by_run[row.run].append(row.asDict())
        for run_index in sorted(ranges_by_run)[:max_runs]:
            self._land(ranges_by_run[run_index], {"records_per_run": records_per_run})

    def replay_quarantine(self) -> None:
        """Ingest quarantined records that can now be decoded, for example because their schema was registered late.

        Replay is idempotent: each record is written as many times as it was read by the run that quarantined it.
        """
        if self._quarantine is None:
            raise ValueError("this ingest has no quarantine to replay")
        quarantine_refs_df = (
            self._commits(f"{QUARANTINE_PROGRESS_KEY} array<string>")
            .select(f"noted.{QUARANTINE_PROGRESS_KEY}")
            .dropna()
        )
        quarantined_df = read_rejected_for_commits(
            self._log.spark,
            [ref for (ref,) in collect_metadata(quarantine_refs_df, "runs")],
        )
        with materialized(
            flatten_with_source_position(
                self._payloads.decode(quarantined_df, self._topic)
            )
        ) as decoded_df:
            existing_df = look_up(
                self.table.read().select(*_POSITION_COLUMNS),
                decoded_df.select(*_POSITION_COLUMNS),
                _POSITION_COLUMNS,
                "left_semi",
            )
            append_to(
                self.table,
                decoded_df.join(existing_df.distinct(), _POSITION_COLUMNS, "left_anti"),
                None,
                self._partition_by,
            )

    def history(self) -> DataFrame:
        """Return each committed run's offsets and counts per partition; ``run_no`` is the table version it wrote."""
        return self._commits(f"run array<struct<{_RUN_REPORT_SCHEMA}>>").selectExpr(
            "version AS run_no", "inline(noted.run)"
        )

    def _commits(self, metadata_schema: str) -> DataFrame:
        if isinstance(self.table, HudiTable):
            raise ValueError("the history of a Hudi table is in its own timeline")
        return self.table.history(metadata_schema)

    def _land(self, offset_ranges: list[dict], extra_metadata: dict) -> None:
        """Commit one offset range per partition along with the new offsets, a run report and ``extra_metadata``."""
        end_offsets = {
            offset_range["msg_partition"]: offset_range["next_offset"]
            for offset_range in offset_ranges
        }

        def build_commit_metadata(written_df: DataFrame) -> dict:
            written_counts = dict(
                collect_metadata(count_by(written_df, "msg_partition"), "partitions")
            )
            run_report = [
                {
                    **offset_range,
                    "rows_landed": written_counts.get(offset_range["msg_partition"], 0),
                }
                for offset_range in offset_ranges
            ]
            return {
                **extra_metadata,
                **_build_offset_metadata(self.offsets, end_offsets),
                "run": run_report,
            }

        if not offset_ranges and self.table.exists():
            return
        with screened(
            self._payloads.decode(self._backlog(end_offsets), self._topic),
            self._quarantine,
        ) as (valid_df, quarantine_metadata):
            output_df = flatten_with_source_position(valid_df)
            append_to(
                self.table,
                output_df,
                lambda written_df: build_commit_metadata(written_df)
                | quarantine_metadata,
                self._partition_by,
            )
        self.offsets.update(end_offsets)

    def _backlog(self, end_offsets: Offsets | None = None) -> DataFrame:
        return self._log.read_topic_since(self._topic, self.offsets, end_offsets)


def initialize_page_counts(table: Table, views_df: DataFrame) -> None:
    """Initialize the page count table from views ingested before the topic's saved offsets."""
    table.overwrite(count_by(views_df.where(F.col("pageid").isNotNull()), "pageid"))


def update_page_counts(
    table: Table,
    log: Log,
    topic: str,
    payload_format: PayloadFormat,
    saved_offsets: DataFrame | None = None,
) -> None:
    """Add a topic's new views to the stored ``count`` per ``pageid``, skipping values that fail to decode."""
    start_offsets = get_resume_offsets(table, topic, saved_offsets)
    end_offsets_df = (
        log.read_topic_since(topic, start_offsets)
        .groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1)
    )
    end_offsets = dict(collect_metadata(end_offsets_df, "partitions"))
    if end_offsets:
        views_df = flatten_with_source_position(
            payload_format.decode(
                log.read_topic_since(topic, start_offsets, end_offsets), topic
            )
        )
        counts_df = count_by(views_df, "pageid")
        if table.exists():
            counts_df = (
                counts_df.unionByName(table.read())
                .groupBy("pageid")
                .agg(F.sum("count").alias("count"))
            )
        table.overwrite(counts_df, _build_offset_metadata(start_offsets, end_offsets))


def _build_topic_table(
    spark: SparkSession,
    topic: str,
    base_path: str,
    table_format: str,
    partition_by: str | None,
    database: str | None,
) -> AppendTarget:
    path = get_table_path(base_path, topic)
    if table_format not in TABLE_FORMATS:
        raise ValueError(f"the table format must be one of {TABLE_FORMATS}")
    if table_format == "committed":
        return Table(spark, path, partition_by and partition_value_sql(partition_by))
    database = database or spark.catalog.currentDatabase()
    if table_format == "hudi":
        return HudiTable(
            spark, path, _POSITION_COLUMNS, ["msg_offset"], partition_by, database
        )
    catalog_conf_key = f"spark.sql.catalog.{spark.catalog.currentCatalog()}"
    if table_format == "iceberg" and "iceberg" not in spark.conf.get(
        catalog_conf_key, ""
    ):
        raise ValueError(
            f"an Iceberg table needs a session in which {catalog_conf_key} names Iceberg's catalog"
        )
    return CatalogTable(
        spark,
        f"`{database}`.`{get_table_name(topic).replace('.', '_')}`",
        path,
        table_format,
    )


def _build_offset_metadata(start_offsets: Offsets, end_offsets: Offsets) -> dict:
    return {"next_offsets": sorted({**start_offsets, **end_offsets}.items())}


def _partition_range_aggregates(
    record_count: Column,
    first_offset_col: str,
    last_offset_col: str,
    row_count_col: str,
) -> list[Column]:
    """Build the aggregates for a run's offset range and counts in one partition."""
    return [
        record_count.alias("records"),
        F.min(first_offset_col).alias("first_offset"),
        (F.max(last_offset_col) + 1).alias("next_offset"),
        F.sum(row_count_col).alias("rows_read"),
    ]
