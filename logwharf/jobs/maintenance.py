"""Repair, reload and compaction jobs for landed tables. Changes to commit-based tables are atomic."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logwharf.functions.times import DAY
from logwharf.operators.decoding import value_to_json
from logwharf.operators.joins import look_up
from logwharf.operators.json_values import parse_json_pageviews
from logwharf.operators.keyed import latest_by_key, replace_by_key
from logwharf.operators.offsets import prune_to_offset_ranges, offset_range_aggregates
from logwharf.operators.profiles import (
    get_deleted_visitors,
    exclude_views_by_visitors,
    filter_views_by_visitors,
)
from logwharf.operators.records import to_landed_records, to_pageview_rows
from logwharf.schemas import LANDED_RECORD_SCHEMA, PAGEVIEW_ROW_SCHEMA, POSITION_COLUMNS
from logwharf.scratch import materialized, temporary_folder
from logwharf.session import overridden
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.folders import insert, read_inserted
from logwharf.sinks.keyed_table import KeyedTable
from logwharf.sinks.quarantine import (
    filter_valid,
    validate_batch,
    validate_batch_eagerly,
    screened,
)
from logwharf.sinks.table import PartitionSubfolders, Table
from logwharf.small_tables import collect_metadata
from logwharf.sources.payloads import PayloadFormat
from logwharf.sources.topics import Log


def merge_topic(
    table: Table,
    log: Log,
    topic: str,
    payload_format: PayloadFormat,
    quarantine: str | None = None,
    fields: Sequence[str] | None = None,
) -> None:
    """Re-decode a topic and upsert it into a landed table, keyed by log position.

    Only table partitions that contain or receive one of the topic's positions are rewritten. ``fields`` restricts
    the JSON values to the fields present in the table's other rows.

    Partitions that receive rows are always rewritten, so only the others are scanned for misplaced rows. Each side
    of that join is pruned to the other's offset ranges. If no rows remain, Spark eliminates the join.
    """
    with _redecode_records(
        log.read_topic(topic), topic, payload_format, quarantine, fields
    ) as batch:
        target_labels, batch_ranges = _collect_slices_and_offset_ranges(table, batch)
        other_rows = prune_to_offset_ranges(
            table.read_except(target_labels).where(F.col("topic") == topic),
            batch_ranges,
        )
        ranges = collect_metadata(
            other_rows.groupBy("msg_partition").agg(*offset_range_aggregates()),
            "partitions",
        )
        misplaced = look_up(
            other_rows,
            prune_to_offset_ranges(batch, ranges).select(*POSITION_COLUMNS),
            POSITION_COLUMNS,
            "left_semi",
        )
        table.rewrite(
            misplaced,
            lambda existing: replace_by_key(existing, batch, POSITION_COLUMNS),
            target_labels,
        )


def upsert_batches_in_order(
    table: KeyedTable, df: DataFrame, batch_column: str
) -> None:
    """Upsert ``df`` in batches ordered by a date or numeric column, with one commit per batch.

    All batches are precombined in one pass and staged in separate folders to avoid rescanning the input for each.
    A rerun resumes from the last committed batch, reapplying it if it has changed. Older batches are skipped if
    their checksum was already applied. Any other older batch raises ``ValueError`` before the table is modified.
    """
    with temporary_folder(table.spark) as staging_dir:
        insert(
            latest_by_key(df, [batch_column, *table.rule.keys], table.rule.ordering),
            staging_dir,
            batch_column,
        )
        staged = read_inserted(table.spark, staging_dir, df.schema, batch_column)
        batch_key = F.col(batch_column)
        last_committed = F.lit(table.progress.get(batch_column)).cast(
            df.schema[batch_column].dataType
        )
        batch_checksums = staged.groupBy(batch_key).agg(
            F.bit_xor(F.xxhash64(*df.columns)).alias("checksum")
        )
        batch_metadata = batch_checksums.select(
            batch_key, (batch_key < last_committed).alias("is_older"), "checksum"
        )
        batches = sorted(collect_metadata(batch_metadata, "batches"))
        checksum_history = (
            table.history("batch_checksum bigint")
            .select("noted.batch_checksum")
            .distinct()
        )
        applied = {
            checksum for (checksum,) in collect_metadata(checksum_history, "batches")
        }
        if rejected := [
            str(batch[0])
            for batch in batches
            if batch.is_older and batch.checksum not in applied
        ]:
            raise ValueError(
                f"batches {rejected} are older than {table.progress[batch_column]}, which has been applied"
            )
        for batch_id, _, checksum in batches:
            if checksum not in applied:
                table.upsert(
                    staged.where(batch_key == batch_id),
                    {batch_column: str(batch_id), "batch_checksum": checksum},
                )
        if not table.exists():
            table.upsert(staged)


def replace_day(
    table: Table,
    log: Log,
    topic: str,
    day: date,
    payload_format: PayloadFormat,
    quarantine: str | None = None,
    fields: Sequence[str] | None = None,
) -> None:
    """Overwrite one UTC day of a topic in a landed table with the topic's deduplicated records for that day."""
    start = datetime.combine(day, time(), UTC)
    day_filter = (
        (F.col("topic") == topic)
        & (F.col("msg_timestamp") >= start)
        & (F.col("msg_timestamp") < start + DAY)
    )
    records = log.read_topic(topic).where(day_filter)
    with _redecode_records(
        records, topic, payload_format, quarantine, fields
    ) as new_rows:
        old_rows = table.read().where(day_filter)
        table.rewrite(
            new_rows.unionByName(old_rows),
            lambda existing: existing.where(~day_filter).unionByName(new_rows),
        )


def erase_visitors(table: Table, profile_records: DataFrame) -> None:
    """Delete the pageviews of every visitor whose latest record in the keyed topic is a tombstone.

    The old data files are no longer read, but remain on disk until the table's ``stale_folders`` are removed.
    """
    with materialized(get_deleted_visitors(profile_records)) as deleted:
        table.rewrite(
            filter_views_by_visitors(table.read(), deleted),
            lambda existing: exclude_views_by_visitors(existing, deleted),
        )


def reload_table(
    target: CatalogTable,
    log: Log,
    topic: str,
    payload_format: PayloadFormat,
    quarantine: str | None = None,
) -> None:
    """Drop and recreate a landed catalog table, then load all records retained in its topic.

    The old files are left in place, and the new table uses a sibling folder. The topic is validated before
    the table is dropped, so an invalid value cannot leave the table empty.
    """
    decoded = payload_format.to_json(log.read_topic(topic), [topic])
    validate_batch_eagerly(decoded, quarantine)
    target.drop()
    target.create(LANDED_RECORD_SCHEMA, partition_by="msg_partition")
    target.append(to_landed_records(filter_valid(decoded)))


def promote_landed_json(
    landed: DataFrame, target: CatalogTable, quarantine: str | None = None
) -> None:
    """Parse pageviews from landed JSON values and append them to the typed pageview table, partitioned by page."""
    target.create(PAGEVIEW_ROW_SCHEMA, partition_by="pageid")
    target.append(
        to_pageview_rows(validate_batch(parse_json_pageviews(landed), quarantine))
    )


def merge_files(
    table: Table | KeyedTable | CatalogTable, target_bytes: int = 256 << 20
) -> None:
    """Compact the small files in each partition in a single operation, without changing any rows.

    Commit-based tables skip subfolders whose average file size is at least an eighth of ``target_bytes``.
    Catalog tables are rewritten in full. The target size is measured before Parquet compression.

    Table partitions never share a file, so they are not coalesced into one task to reach the target size.
    """
    is_partitioned = (
        table.is_partitioned()
        if isinstance(table, CatalogTable)
        else bool(table.commit.slice_by)
    )
    compaction_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": (
            "false" if is_partitioned else "true"
        ),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with overridden(table.spark, compaction_conf):
        if isinstance(table, CatalogTable):
            table.merge_files()
        else:
            table.consolidate(_find_fragmented_folders(table, target_bytes))


def _find_fragmented_folders(
    table: Table | KeyedTable, target_bytes: int
) -> PartitionSubfolders:
    fragmented = {}
    for label, subfolders in table.commit.folders.items():
        stats = {name: table.folder.files_and_bytes(name) for name in subfolders}
        small_file_counts = {
            name: count
            for name, (count, size) in stats.items()
            if size < count * target_bytes / 8
        }
        if sum(small_file_counts.values()) > 1:
            fragmented[label] = small_file_counts.keys()
    return fragmented


def _collect_slices_and_offset_ranges(
    table: Table, batch: DataFrame
) -> tuple[set[str], list[Row]]:
    """Collect the batch's table partition labels and its offset range per topic partition in a single pass."""
    grouped = table.with_label(batch).groupingSets(
        [["label"], ["msg_partition"]], "label", "msg_partition"
    )
    rows = collect_metadata(
        grouped.agg(*offset_range_aggregates()), "slices and partitions"
    )
    return {row.label for row in rows if row.label is not None}, [
        row for row in rows if row.label is None
    ]


@contextmanager
def _redecode_records(
    records: DataFrame,
    topic: str,
    payload_format: PayloadFormat,
    quarantine: str | None,
    fields: Sequence[str] | None,
) -> Iterator[DataFrame]:
    """Yield one landed row per position with a decodable or null value. An interrupted repair can be rerun."""
    with screened(payload_format.decode(records, topic), quarantine) as (valid, _):
        with materialized(
            to_landed_records(value_to_json(valid, fields)).distinct()
        ) as landed:
            yield landed
