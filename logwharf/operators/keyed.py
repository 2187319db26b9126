"""Key-based operations: deduplication, upserts, log compaction and change history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.sql_text import case_when, quote_literal
from logwharf.operators.joins import look_up
from logwharf.operators.ordered import block_id, with_previous
from logwharf.schemas import POSITION_COLUMNS, REASON_COLUMN, TOPIC_PARTITION_COLUMNS

# Brokers compact each partition independently, so a key is only unique within a partition.
LOG_KEY = [*TOPIC_PARTITION_COLUMNS, "msg_key"]


def flag_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Set ``reason`` to ``null_<column>`` for the first required column that is null, or to null if none is."""
    error_cases = [
        (f"`{name}` IS NULL", quote_literal(f"null_{name}"))
        for name in required_columns
    ]
    return df.withColumn(REASON_COLUMN, F.expr(case_when(error_cases, "string(NULL)")))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, comparing the ``order_by`` columns in order with nulls lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Uses an aggregate
    rather than a window so that each input task reduces a hot key to one row before the shuffle.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_columns:
        return df.distinct()
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``batch`` by key and merge it into ``target``, replacing all rows with a matching key.

    ``order_by`` only applies within the batch; an incoming row replaces existing rows even if it is older.
    """
    return replace_by_key(target, latest_by_key(batch, keys, order_by), keys)


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch that is already deduplicated by key."""
    unmatched = look_up(target, batch.select(*keys), keys, "left_anti")
    return unmatched.select(*target.columns).unionByName(batch)


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key. Empty keys are kept."""
    return records.where(F.col("msg_key").isNotNull())


def compact(records: DataFrame) -> DataFrame:
    """Apply log compaction: keep each key's highest-offset record, unless it is a tombstone."""
    return latest_by_key(drop_null_keys(records), LOG_KEY, ["msg_offset"]).where(
        F.col("msg_value").isNotNull()
    )


def state_as_of(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the live entries just before ``timestamp``, with their current status as ``fate``: same, changed or deleted."""
    entry = F.struct("msg_offset", "msg_value")
    key_states = (
        drop_null_keys(records)
        .groupBy(*LOG_KEY)
        .agg(
            F.max(F.when(F.col("msg_timestamp") < timestamp, entry)).alias("past"),
            F.max(entry).alias("now"),
        )
    )
    past_value = F.col("past.msg_value")
    current_value = F.col("now.msg_value")
    status = (
        F.when(current_value.isNull(), "deleted")
        .when(current_value == past_value, "same")
        .otherwise("changed")
    )
    return key_states.where(past_value.isNotNull()).select(
        *TOPIC_PARTITION_COLUMNS,
        "past.msg_offset",
        "msg_key",
        past_value,
        status.alias("fate"),
    )


def change_history(records: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes in a keyed log, each valid up to ``until_offset``.

    No-op writes (unchanged values and tombstones for absent keys) are omitted.
    """
    offset = F.col("msg_offset")
    old = F.col("old_value")
    new = F.col("new_value")
    writes = drop_null_keys(records).select(
        *POSITION_COLUMNS,
        "msg_timestamp",
        "msg_key",
        F.col("msg_value").alias("new_value"),
    )
    lagged = with_previous(
        writes.distinct(), LOG_KEY, [offset], block_id(offset), "old_value", new
    )
    changes = lagged.where(~old.eqNullSafe(new))
    history = with_previous(
        changes, LOG_KEY, [offset.desc()], block_id(offset), "until_offset", offset
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return history.select(
        *POSITION_COLUMNS,
        "msg_timestamp",
        "msg_key",
        change_type.alias("change"),
        old,
        new,
        "until_offset",
    )
