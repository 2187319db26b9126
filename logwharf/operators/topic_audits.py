"""Topic health reports that need no decoding: offset gaps, consumer lag, skew, late and lost records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.functions.text import utf8_text
from logwharf.functions.times import to_micros, micros_between
from logwharf.operators.keyed import LOG_KEY, drop_null_keys
from logwharf.operators.offsets import (
    WORD_BITS,
    count_distinct_offsets,
    build_offset_bitmaps,
)
from logwharf.operators.ordered import (
    block_id,
    top_per_group,
    with_preceding_max,
    with_previous,
)
from logwharf.schemas import POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS
from logwharf.small_tables import broadcast_if_small


def compute_partition_coverage(
    records: DataFrame, declared_topics: DataFrame
) -> DataFrame:
    """Compare declared ``(topic, partitions)`` with the records to find empty and undeclared partitions."""
    expected = declared_topics.where("partitions > 0").selectExpr(
        "topic",
        "explode(sequence(0, partitions - 1)) AS msg_partition",
        "true AS declared",
    )
    bitmaps = build_offset_bitmaps(records, TOPIC_PARTITION_COLUMNS)
    actual = bitmaps.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count_distinct_offsets().alias("records")
    )
    return expected.join(actual, TOPIC_PARTITION_COLUMNS, "full").fillna(
        {"declared": False, "records": 0}
    )


def detect_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's first and last record.

    In the offset bitmap, a gap ends where a run of set bits begins. It starts after the highest set bit
    below that run, which is in either the same word or the previous one.
    """
    word, bits = F.col("word"), F.col("bits")
    bitmaps = build_offset_bitmaps(records, TOPIC_PARTITION_COLUMNS)
    run_starts = (
        with_previous(
            bitmaps,
            TOPIC_PARTITION_COLUMNS,
            [word],
            block_id(word),
            "before",
            F.struct(word, bits),
        )
        .withColumn("bit", F.expr(f"explode(sequence(0, {2**WORD_BITS - 1}))"))
        .where("bit_get(bits & ~shiftleft(bits, 1), bit) = 1")
    )
    lower_bits = F.expr("bits & ~shiftleft(-1L, bit)")
    gap_start = F.when(lower_bits != 0, _bitmap_end_offset(word, lower_bits)).otherwise(
        _bitmap_end_offset(F.col("before.word"), F.col("before.bits"))
    )
    next_offset = F.shiftleft(word, WORD_BITS) + F.col("bit")
    return run_starts.where(gap_start < next_offset).select(
        *TOPIC_PARTITION_COLUMNS,
        gap_start.alias("gap_start"),
        (next_offset - 1).alias("gap_end"),
        (next_offset - gap_start).alias("missing"),
    )


def compute_consumer_lag(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Count each consumer group's ``pending`` records per partition of its subscribed topics.

    The log is first aggregated into the ranges between each partition's saved offsets, so it is scanned
    once and its records are never fanned out per consumer group.
    """
    boundaries = saved_offsets.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.collect_set("next_offset").alias("stops")
    )
    range_start = F.array_max(
        F.filter("stops", lambda boundary: boundary <= F.col("msg_offset"))
    ).alias("stretch")
    bitmaps = build_offset_bitmaps(
        records.join(broadcast_if_small(boundaries), TOPIC_PARTITION_COLUMNS, "left"),
        [*TOPIC_PARTITION_COLUMNS, range_start],
        F.max("msg_offset").alias("last_offset"),
        F.min("msg_timestamp").alias("oldest"),
    )
    offset_ranges = bitmaps.groupBy(*TOPIC_PARTITION_COLUMNS, "stretch").agg(
        count_distinct_offsets().alias("records"),
        F.max("last_offset").alias("last_offset"),
        F.min("oldest").alias("oldest"),
    )
    join_keys = ["consumer_group", *TOPIC_PARTITION_COLUMNS]
    subscribed_ranges = offset_ranges.join(
        saved_offsets.select("consumer_group", "topic").distinct(), "topic"
    )
    is_pending = F.expr("next_offset IS NULL OR last_offset >= next_offset")
    return (
        subscribed_ranges.join(saved_offsets, join_keys, "full")
        .groupBy(*join_keys, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.zeroifnull(F.sum(F.when(is_pending, F.col("records")))).alias("pending"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
        )
    )


def partition_profile(records: DataFrame) -> DataFrame:
    """Summarize each partition's volume, redeliveries, keys and share of its topic's records."""
    record_sizes = _replace_value_with_size(records)
    deduplicated = record_sizes.groupBy(*record_sizes.columns).agg(
        F.count("*").alias("copies")
    )
    profile = deduplicated.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.count_if(F.isnull("msg_key")).alias("null_keys"),
        F.count_if(F.isnull("value_bytes")).alias("tombstones"),
        F.sum(
            F.zeroifnull(F.octet_length("msg_key")) + F.zeroifnull("value_bytes")
        ).alias("total_bytes"),
    )
    return profile.withColumn(
        "topic_share",
        F.col("records") / F.sum("records").over(Window.partitionBy("topic")),
    )


def hot_keys(records: DataFrame, count: int = 10) -> DataFrame:
    """Return each partition's ``count`` most frequent keys and their share of all its records."""
    key_columns = [*TOPIC_PARTITION_COLUMNS, "msg_key"]
    key_counts = (
        records.select(*POSITION_COLUMNS, "msg_key")
        .distinct()
        .groupingSets([key_columns, TOPIC_PARTITION_COLUMNS], *key_columns)
        .agg(
            F.count("*").alias("records"),
            (F.grouping("msg_key") == 1).alias("is_total"),
        )
        .where("is_total OR msg_key IS NOT NULL")
    )
    # Rank the partition total first so it passes the top-N filter, which avoids a second scan.
    top_keys = top_per_group(
        key_counts,
        TOPIC_PARTITION_COLUMNS,
        [F.desc("is_total"), F.desc("records"), "msg_key"],
        count + 1,
    )
    share = F.col("records") / F.max("records").over(
        Window.partitionBy(*TOPIC_PARTITION_COLUMNS)
    )
    return (
        top_keys.withColumn("partition_share", share)
        .where("NOT is_total")
        .withColumns(
            {"place": F.col("place") - 1, "key_text": utf8_text(F.col("msg_key"))}
        )
        .select(
            *TOPIC_PARTITION_COLUMNS, "place", "key_text", "records", "partition_share"
        )
    )


def detect_out_of_order_records(records: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return records whose timestamp is more than ``tolerance`` behind that of a lower offset in the partition."""
    timestamp = F.col("msg_timestamp")
    offset = F.col("msg_offset")
    record_timestamps = records.select(*POSITION_COLUMNS, timestamp).distinct()
    with_running_max = with_preceding_max(
        record_timestamps,
        TOPIC_PARTITION_COLUMNS,
        [offset],
        block_id(offset),
        "latest_before",
        timestamp,
    )
    lateness_micros = micros_between(timestamp, F.col("latest_before"))
    return with_running_max.where(lateness_micros > to_micros(tolerance)).withColumn(
        "behind_ms", F.call_function("div", lateness_micros, F.lit(1000))
    )


def timestamp_collisions(records: DataFrame) -> DataFrame:
    """Find timestamps shared by multiple records, which an upsert keyed on timestamp would reduce to one row."""
    group_keys = ["topic", "msg_timestamp"]
    payload_digests = records.select(
        *POSITION_COLUMNS, "msg_timestamp", _payload_digest()
    ).distinct()
    timestamp_counts = payload_digests.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        (F.count("*") - 1).alias("overwritten"),
        F.count_distinct("payload").alias("distinct_payloads"),
    )
    return timestamp_counts.where("records > 1")


def producer_retries(records: DataFrame) -> DataFrame:
    """Count, per partition, the non-tombstone ``records`` that duplicate an earlier key and value at a new offset.

    Unlike redeliveries, these ``retries`` are not removed by deduplicating on position, so they inflate every count.
    """
    by_payload = records.where(F.col("msg_value").isNotNull()).groupBy(
        *TOPIC_PARTITION_COLUMNS, _payload_digest()
    )
    attempts = by_payload.agg(F.count_distinct("msg_offset").alias("attempts"))
    return attempts.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("attempts").alias("records"),
        F.sum(F.col("attempts") - 1).alias("retries"),
        F.max("attempts").alias("most_attempts"),
    )


def scattered_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic, which breaks ordering and compaction guarantees.

    ``live_partitions`` counts the partitions where the key would still have a value after compaction. A tombstone
    only applies within its own partition, so a key that is live in only some may be an incomplete delete.
    """
    key_stats = (
        drop_null_keys(_replace_value_with_size(records))
        .groupBy(*LOG_KEY)
        .agg(F.max_by("value_bytes", "msg_offset").alias("value_bytes"))
        .groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("partitions"),
            F.count("value_bytes").alias("live_partitions"),
        )
    )
    return key_stats.where("partitions > 1").withColumn(
        "msg_key", utf8_text(F.col("msg_key"))
    )


def compaction_savings(records: DataFrame) -> DataFrame:
    """Report records and bytes per partition before and after compaction, and the ``dirty_ratio`` of bytes freed."""
    record_bytes = F.zeroifnull(F.octet_length("msg_key")) + F.zeroifnull("value_bytes")
    key_stats = (
        _replace_value_with_size(records)
        .distinct()
        .groupBy(*LOG_KEY)
        .agg(
            F.count("*").alias("records"),
            F.sum(record_bytes).alias("bytes"),
            F.max_by(
                F.octet_length("msg_key") + F.col("value_bytes"), "msg_offset"
            ).alias("kept"),
        )
    )
    totals = key_stats.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("total_bytes"),
        F.count("kept").alias("kept_records"),
        F.zeroifnull(F.sum("kept")).alias("kept_bytes"),
    )
    return totals.withColumn(
        "dirty_ratio", 1 - F.try_divide("kept_bytes", "total_bytes")
    )


def reconcile(records: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Reconcile a landed table with its source topics by position, counting positions per ``status``.

    A position in both is ``landed``, or ``doubled`` if the table has duplicates. A position only in the log
    is ``missing`` if the table has a higher offset, otherwise ``pending``. A position only in the table is
    ``unexpected`` if the log has a lower offset, otherwise ``expired``.
    """
    combined = records.select(
        *POSITION_COLUMNS, F.lit(False).alias("stored")
    ).unionByName(landed_records.select(*POSITION_COLUMNS, F.lit(True).alias("stored")))
    offset = F.col("msg_offset")
    in_table = F.col("stored")
    offset_bounds = combined.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min(F.when(~in_table, offset)).alias("log_start"),
        F.max(F.when(in_table, offset)).alias("table_end"),
    )
    positions = combined.groupBy(*POSITION_COLUMNS).agg(
        F.bool_or(~in_table).alias("in_log"), F.count_if(in_table).alias("copies")
    )
    copies = F.col("copies")
    status = (
        F.when(
            ~F.col("in_log"),
            F.when(offset > F.col("log_start"), "unexpected").otherwise("expired"),
        )
        .when(
            copies == 0,
            F.when(offset < F.col("table_end"), "missing").otherwise("pending"),
        )
        .when(copies == 1, "landed")
        .otherwise("doubled")
    )
    return (
        positions.join(broadcast_if_small(offset_bounds), TOPIC_PARTITION_COLUMNS)
        .groupBy(*TOPIC_PARTITION_COLUMNS, status.alias("status"))
        .agg(
            F.count("*").alias("positions"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum(copies).alias("table_rows"),
        )
    )


def _bitmap_end_offset(word: Column, bits: Column) -> Column:
    """Return one past the highest offset set in the bitmap ``bits`` at index ``word``."""
    return F.shiftleft(word, WORD_BITS) + F.length(F.bin(bits))


def _payload_digest() -> Column:
    """Hash the key and value with SHA-256 to avoid shuffling them.

    A length prefix distinguishes null from empty and marks the boundary between key and value.
    """
    length_prefix = F.format_string(
        "%s,%s,", F.octet_length("msg_key"), F.octet_length("msg_value")
    ).cast("binary")
    content = F.concat(
        length_prefix,
        *(F.coalesce(name, F.lit(b"")) for name in ("msg_key", "msg_value")),
    )
    return F.unhex(F.sha2(content, 256)).alias("payload")


def _replace_value_with_size(records: DataFrame) -> DataFrame:
    """Replace each value with its size in bytes to avoid shuffling payloads."""
    return records.select(
        *POSITION_COLUMNS, "msg_key", F.octet_length("msg_value").alias("value_bytes")
    )
