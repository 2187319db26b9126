"""Join pageviews with the keyed topic that holds each visitor's profile.

A visitor's records can span partitions, whose offsets are not comparable, so they are ordered by timestamp first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.text import utf8_text
from logwharf.functions.times import HOUR, floor_time
from logwharf.operators.joins import look_up
from logwharf.operators.keyed import latest_by_key, drop_null_keys
from logwharf.operators.ordered import with_preceding_max

_RECENCY_COLUMNS = ["msg_timestamp", "msg_partition", "msg_offset"]


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_by_key(
        drop_null_keys(records).select("msg_key", *_RECENCY_COLUMNS, "msg_value"),
        ["msg_key"],
        _RECENCY_COLUMNS,
    )


def _with_visitor_key(views: DataFrame) -> DataFrame:
    return views.withColumn("visitor_key", F.col("userid").cast("binary"))


def get_current_profiles(records: DataFrame) -> DataFrame:
    """Return the current ``profile`` for each ``visitor_key`` whose latest record is not a tombstone."""
    active_records = _get_latest_records(records).where(F.col("msg_value").isNotNull())
    return active_records.select(
        F.col("msg_key").alias("visitor_key"),
        utf8_text(F.col("msg_value")).alias("profile"),
    )


def get_deleted_visitors(records: DataFrame) -> DataFrame:
    """Return each ``visitor_key`` whose latest record is a tombstone."""
    tombstone_flags = records.withColumn("msg_value", F.col("msg_value").isNull())
    return (
        _get_latest_records(tombstone_flags)
        .where("msg_value")
        .select(F.col("msg_key").alias("visitor_key"))
    )


def get_visitor_keys(views: DataFrame) -> DataFrame:
    """Return the distinct ``visitor_key`` values for ``views``."""
    return _with_visitor_key(views).select("visitor_key").distinct()


def filter_profiles_by_visitors(profiles: DataFrame, visitors: DataFrame) -> DataFrame:
    """Filter the output of ``get_current_profiles`` to the given ``visitor_key`` values."""
    return look_up(profiles, visitors, ["visitor_key"], "left_semi")


def filter_views_by_visitors(views: DataFrame, visitors: DataFrame) -> DataFrame:
    """Filter views to the given ``visitor_key`` values."""
    return look_up(
        _with_visitor_key(views), visitors, ["visitor_key"], "left_semi"
    ).drop("visitor_key")


def exclude_views_by_visitors(views: DataFrame, visitors: DataFrame) -> DataFrame:
    """Drop views that match the given ``visitor_key`` values. Views with a null ``userid`` are kept."""
    return look_up(
        _with_visitor_key(views), visitors, ["visitor_key"], "left_anti"
    ).drop("visitor_key")


def with_profile(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each view's ``profile`` from the output of ``get_current_profiles``."""
    return look_up(_with_visitor_key(views), profiles, ["visitor_key"], "left").drop(
        "visitor_key"
    )


def with_profile_as_of(views: DataFrame, records: DataFrame) -> DataFrame:
    """Add the visitor's ``profile`` as of each view's ``ts`` (a point-in-time join).

    Joining on the key alone would pair every view of a high-volume visitor with every one of their updates.
    Instead, the distinct view and update timestamps form one timeline per visitor, the latest update is
    forward-filled in hourly blocks, and views are joined to it on visitor and timestamp.
    """
    join_keys = ["visitor_key", "ts"]
    keyed_views = _with_visitor_key(views)
    updates = drop_null_keys(records).select(
        F.col("msg_key").alias("visitor_key"),
        F.col("msg_timestamp").alias("ts"),
        F.struct(*_RECENCY_COLUMNS, "msg_value").alias("update"),
    )
    timeline = (
        updates.unionByName(
            keyed_views.select(*join_keys).dropna(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max("update").alias("update"))
    )
    hour = floor_time(F.col("ts"), HOUR)
    forward_filled = with_preceding_max(
        timeline, ["visitor_key"], ["ts"], hour, "earlier", F.col("update")
    )
    profiles = forward_filled.select(
        *join_keys,
        utf8_text(F.coalesce("update", "earlier").msg_value).alias("profile")
    )
    return look_up(keyed_views, profiles.dropna(), join_keys, "left").select(
        *views.columns, "profile"
    )
