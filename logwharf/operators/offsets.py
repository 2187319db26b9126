"""Filter, count and assign offsets in topic partitions.

Offsets can have gaps and records can be redelivered, so neither an offset range nor a row count gives the
number of distinct records.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logwharf.functions.sql_text import is_in, quote_literal
from logwharf.operators.ordered import (
    block_sizes,
    block_id,
    with_row_number,
    with_row_number_of_copies,
)
from logwharf.schemas import TOPIC_PARTITION_COLUMNS
from logwharf.small_tables import collect_metadata, create_local_df

# Maps partition to offset for a single topic. Need not cover every partition.
Offsets = Mapping[int, int]

# Maximum number of offset ranges pushed down to Parquet scans. Beyond this, partitions share ranges.
MAX_SPELLED_OUT = 64

WORD_BITS = 6


def filter_by_offsets(
    records: DataFrame, start: Offsets, stop: Offsets | None = None
) -> DataFrame:
    """Filter one topic's records to each partition's range from ``start`` (inclusive) to ``stop`` (exclusive).

    A partition missing from ``start`` is read from its beginning. If ``stop`` is given, a partition
    missing from it is skipped.
    """
    partitions = list(start if stop is None else stop)
    pruned = records.where(_build_scan_filter(start, stop))
    if len(partitions) <= MAX_SPELLED_OUT:
        return pruned
    rows = [
        (partition, start.get(partition), stop and stop[partition])
        for partition in partitions
    ]
    bounds = F.broadcast(
        create_local_df(
            records.sparkSession, rows, "msg_partition int, _start bigint, _stop bigint"
        )
    )
    in_range = "(_start IS NULL OR msg_offset >= _start) AND (_stop IS NULL OR msg_offset < _stop)"
    return (
        pruned.join(bounds, "msg_partition", "left")
        .where(in_range)
        .select(*records.columns)
    )


def offset_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``first`` and ``last`` offset of a group."""
    return [F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")]


def prune_to_offset_ranges(
    records: DataFrame, offset_ranges: Iterable[Row]
) -> DataFrame:
    """Prune one topic's scan to ``offset_ranges``, each a ``msg_partition`` with its ``offset_range_aggregates``.

    Above ``MAX_SPELLED_OUT`` partitions, bounds are shared, so some out-of-range records may remain.
    """
    valid_ranges = [
        row
        for row in offset_ranges
        if row.msg_partition is not None and row.first is not None
    ]
    start = {row.msg_partition: row.first for row in valid_ranges}
    stop = {row.msg_partition: row.last + 1 for row in valid_ranges}
    return records.where(_build_scan_filter(start, stop))


def _build_scan_filter(start: Offsets, stop: Offsets | None) -> str:
    """Build a SQL predicate for the offset bounds.

    When partitions must share a range, they are grouped by similar start offset and use the group's widest bounds.
    """
    sorted_partitions = sorted(
        start if stop is None else stop,
        key=lambda partition: (partition in start, start.get(partition)),
    )
    group_size = -(-len(sorted_partitions) // MAX_SPELLED_OUT) or 1
    predicates = []
    for group in (
        sorted_partitions[i : i + group_size]
        for i in range(0, len(sorted_partitions), group_size)
    ):
        bounds = [is_in("msg_partition", group)]
        bounds += [f"msg_offset >= {start[group[0]]:d}"] if group[0] in start else []
        bounds += (
            [f"msg_offset < {max(stop[partition] for partition in group):d}"]
            if stop
            else []
        )
        predicates.append(" AND ".join(bounds))
    return (
        " OR ".join(
            predicates
            if stop is not None
            else [*predicates, _exclude_partitions_sql(start)]
        )
        or "false"
    )


def _exclude_partitions_sql(partitions: Collection[int]) -> str:
    """Build a predicate excluding ``partitions``. Uses ranges because Parquet statistics cannot prune on NOT IN."""
    range_starts = sorted(
        partition for partition in partitions if partition - 1 not in partitions
    )
    range_ends = sorted(
        partition for partition in partitions if partition + 1 not in partitions
    )
    predicates = [
        f"(msg_partition < {first:d} OR msg_partition > {last:d})"
        for first, last in zip(range_starts, range_ends)
    ]
    return " AND ".join(predicates) or "true"


def build_offset_bitmaps(
    records: DataFrame, group: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate each group's offsets into bitmaps: ``bits`` marks which of the 64 offsets in ``word`` are present.

    Adjacent offsets are stored in the same file, so this deduplicates redeliveries exactly while shuffling up
    to 64 times fewer rows than ``distinct`` would. Use ``count_distinct_offsets`` to count the set bits.
    """
    word_index = F.shiftright("msg_offset", WORD_BITS).alias("word")
    bitmap = F.expr(
        f"bit_or(shiftleft(1L, int(msg_offset & {2**WORD_BITS - 1})))"
    ).alias("bits")
    return records.groupBy(*group, word_index).agg(bitmap, *aggregates)


def count_distinct_offsets() -> Column:
    """Return an aggregate expression that counts the offsets in the output of ``build_offset_bitmaps``."""
    return F.zeroifnull(F.sum(F.bit_count("bits")))


def offsets_at_time(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's ``start_offset``: the lowest offset of a record at or after ``timestamp``, if any."""
    candidates = records.where(F.col("msg_timestamp") >= timestamp)
    return candidates.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("start_offset")
    )


def replay_from(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return deduplicated records, starting at each partition's offset for ``timestamp``.

    Records after that offset are included even if their own timestamp is earlier.
    """
    start_offsets = offsets_at_time(records, timestamp)
    offsets_by_topic = defaultdict(dict)
    rows = collect_metadata(start_offsets, "partitions")
    for topic, partition, offset in rows:
        offsets_by_topic[topic][partition] = offset
    predicates = [
        f"topic = {quote_literal(topic)} AND {is_in('msg_partition', start)} AND ({_build_scan_filter(start, None)})"
        for topic, start in offsets_by_topic.items()
    ]
    broadcast_offsets = F.broadcast(
        create_local_df(records.sparkSession, rows, start_offsets.schema)
    )
    pruned = records.where(" OR ".join(predicates) or "false")
    replayed = pruned.join(broadcast_offsets, TOPIC_PARTITION_COLUMNS).where(
        "msg_offset >= start_offset"
    )
    return replayed.select(*records.columns, "start_offset").distinct()


def with_new_positions(
    records: DataFrame,
    partitions: int,
    order_by: Sequence[str],
    repeated: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Assign each record a ``new_partition`` and ``new_offset`` in a topic with ``partitions`` partitions.

    Records are partitioned by the CRC-32 of ``msg_key``, so a key's records stay together. Offsets start at 0
    and follow ``order_by``, whose first column must be an integer and is also used to partition null-key records.
    Set ``repeated`` if duplicate records make ``order_by`` non-unique. Pass the records' ``new_block_sizes`` as
    ``sizes`` if already computed.
    """
    assigned = _with_new_partition(records, partitions, order_by)
    add_row_number = with_row_number_of_copies if repeated else with_row_number
    return add_row_number(
        assigned,
        ["new_partition"],
        order_by,
        block_id(F.col(order_by[0])),
        "new_offset",
        sizes,
    )


def new_block_sizes(
    records: DataFrame, partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Compute the ``block_sizes`` used by ``with_new_positions``, repartitioned by ``new_partition``."""
    assigned = _with_new_partition(records, partitions, order_by)
    sizes = block_sizes(assigned, ["new_partition"], block_id(F.col(order_by[0])))
    return sizes.repartition(partitions, "new_partition")


def _with_new_partition(
    records: DataFrame, partitions: int, order_by: Sequence[str]
) -> DataFrame:
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    partition_key = F.coalesce(
        F.crc32(F.col("msg_key").cast("binary")), F.col(order_by[0])
    )
    return records.withColumn(
        "new_partition", F.pmod(partition_key, F.lit(partitions)).cast("int")
    )
