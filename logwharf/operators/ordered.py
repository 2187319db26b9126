"""Skew-resistant window operations that avoid processing an entire group in one task.

A window over a topic partition or a visitor sorts that group in one task, and one group may hold a third
of the data. These operators split each group into blocks of consecutive rows, process the blocks in
parallel, and pass only one or two rows per block through a group-level window.

The rows of a ``block`` must be contiguous when sorted by ``order_by``. The block and group columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16

# Up to this ratio of duplicates to distinct rows, sorting with the duplicates uses no more memory than
# grouping and counting all rows would.
MAX_DUPLICATE_RATIO = 1 / 8

_BLOCK = "_block"


def block_id(position: Column) -> Column:
    """Return the block id for an offset or line number. A block covers at most 65,536 distinct values."""
    return F.shiftright(position, BLOCK_BITS)


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the previous row in the group, or null for the first row."""
    block_window = Window.partitionBy(*group, _BLOCK).orderBy(*order_by)
    flagged = rows.withColumns({_BLOCK: block, "_value": value}).withColumns(
        {
            name: F.lag("_value").over(block_window),
            "_opens": F.lag(_BLOCK).over(block_window).isNull(),
            "_closes": F.lead(_BLOCK).over(block_window).isNull(),
        }
    )
    cross_block_lag = F.lag("_value").over(
        Window.partitionBy(*group).orderBy(*order_by)
    )
    block_starts = (
        flagged.where("_opens OR _closes")
        .withColumn(name, cross_block_lag)
        .where("_opens")
    )
    return (
        flagged.where("NOT _opens")
        .unionByName(block_starts)
        .drop(_BLOCK, "_value", "_opens", "_closes")
    )


def with_preceding_max(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` of the preceding rows in the group, or null if there is none."""
    partials = _aggregate_preceding_rows(rows, group, order_by, block, value, F.max)
    return partials.withColumn(name, F.greatest("_in_block", "_carried")).drop(
        "_in_block", "_carried"
    )


def block_sizes(rows: DataFrame, group: Sequence[str], block: Column) -> DataFrame:
    """Compute each block's row count (``_total``) and approximate distinct row count (``_distinct``)."""
    distinct_count = F.approx_count_distinct(F.xxhash64(*rows.columns), 0.1)
    blocks = rows.where(block.isNotNull()).groupBy(*group, block.alias(_BLOCK))
    return blocks.agg(F.count("*").alias("_total"), distinct_count.alias("_distinct"))


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with a zero-based, 64-bit row number within each group.

    Pass precomputed ``block_sizes`` as ``sizes`` to save a pass over the data.
    """
    partials = _aggregate_preceding_rows(
        rows, group, order_by, block, F.lit(1), F.sum, sizes
    )
    row_number = F.zeroifnull("_in_block") + F.zeroifnull("_carried")
    return partials.withColumn(name, row_number).drop("_in_block", "_carried")


def with_row_number_of_copies(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add row numbers like ``with_row_number``, for data whose duplicate rows could cause oversized blocks.

    ``sizes`` is evaluated eagerly to estimate the number of duplicates. If there are few, rows are numbered as usual.
    Otherwise identical rows are counted, assigned a range of row numbers, and exploded again. Ranges larger than a
    block are split into chunks, each with its own starting number, and repartitioned across all tasks. Both paths
    produce the same row numbers.
    """
    if sizes is None:
        sizes = block_sizes(rows, group, block)
    if not _has_many_duplicates(sizes):
        return with_row_number(rows, group, order_by, block, name, sizes)
    chunk_size = 1 << BLOCK_BITS
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    range_start = F.zeroifnull("_in_block") + F.zeroifnull("_carried")
    ranges = _aggregate_preceding_rows(
        row_counts, group, order_by, block, F.col("_copies"), F.sum, sizes
    ).select(
        *rows.columns,
        range_start.alias("_first"),
        (range_start + F.col("_copies") - 1).alias("_last"),
    )
    overflow_starts = F.expr(
        f"explode(sequence(_first + {chunk_size}, _last, {chunk_size}))"
    )
    overflow_chunks = ranges.where(f"_last >= _first + {chunk_size}").withColumn(
        "_first", overflow_starts
    )
    chunks = ranges.unionByName(overflow_chunks.repartition(num_partitions, "_first"))
    row_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), "_last")
    )
    return chunks.select(*rows.columns, F.explode(row_numbers).alias(name))


def top_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their one-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so skewed groups are truncated map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn("place", rank).where(F.col("place") <= count)


def _has_many_duplicates(sizes: DataFrame) -> bool:
    """Return whether duplicates exceed the per-block or the overall threshold."""
    total = F.col("_total")
    distinct = F.col("_distinct")
    block_size = 1 << BLOCK_BITS
    exceeds_block_limit = F.bool_or(total > 2 * distinct + block_size)
    exceeds_overall_limit = (
        F.sum(total) > (1 + MAX_DUPLICATE_RATIO) * F.sum(distinct) + block_size
    )
    return bool(sizes.agg(exceeds_block_limit | exceeds_overall_limit).first()[0])


def _aggregate_preceding_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the preceding blocks (``_carried``) and the preceding rows in the block (``_in_block``).

    ``totals`` optionally provides each block's precomputed aggregate as ``_total``.
    """
    # Filter explicitly: the join would infer this filter on one side only, preventing reuse of the upstream plan.
    block_rows = rows.withColumn(_BLOCK, block).where(F.col(_BLOCK).isNotNull())
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*group).orderBy(_BLOCK).rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*group, _BLOCK).orderBy(*order_by).rowsBetween(*frame)
    )
    if totals is None:
        totals = block_rows.groupBy(*group, _BLOCK).agg(agg_func(value).alias("_total"))
    cross_block_aggs = totals.select(
        *group, _BLOCK, agg_func("_total").over(preceding_blocks).alias("_carried")
    )
    in_block_aggs = block_rows.withColumn(
        "_in_block", agg_func(value).over(preceding_rows)
    )
    return in_block_aggs.join(cross_block_aggs, [*group, _BLOCK]).select(
        *rows.columns, "_in_block", "_carried"
    )
