"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.times import utc_date

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Range of viewtime values that are plausible device timestamps in epoch milliseconds.
VALID_EPOCH_MS_RANGE = (1, 4_000_000_000_000)

# Per-task sketches are first merged into this many groups, so no single task receives all of them.
MERGE_GROUPS = 256


def _visitor_sketch_agg() -> Column:
    # Hash the user id because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull("userid"), F.xxhash64("userid")), HLL_PRECISION
    )


def estimate_visitors_per_page(views: DataFrame) -> DataFrame:
    """Return the exact count of ``views`` and the approximate count of distinct ``visitors`` per page."""
    visitor_count = F.hll_sketch_estimate(_visitor_sketch_agg())
    return views.groupBy("pageid").agg(
        F.count("*").alias("views"), visitor_count.alias("visitors")
    )


def build_daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors per page and UTC ``view_date``."""
    valid_views = views.dropna(subset=["userid", "pageid", "ts"])
    return valid_views.groupBy("pageid", utc_date(F.col("ts")).alias("view_date")).agg(
        _visitor_sketch_agg().alias("sketch")
    )


def estimate_rolling_visitors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct ``visitors`` over a trailing window of ``days`` days, for each page and day with a sketch.

    A day may have several sketches, so late-arriving views can be appended as an additional sketch.
    """
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    merged = exploded.groupBy(
        "pageid", F.date_add("view_date", F.col("age")).alias("view_date")
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        F.min("age").alias("age"),
    )
    return merged.where("age = 0").drop("age")


def estimate_frequent_values(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every ``value`` that makes up at least ``min_share`` of the rows, with an ``estimate`` of its count.

    The sketch is sized for an error below ``0.25 * min_share``, and the reporting threshold is ``0.75 * min_share``.
    There are therefore no false negatives, and no value rarer than ``0.5 * min_share`` is reported.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    grouped = df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_values = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)"
    )
    return top_values.where(
        F.col("estimate") >= F.col("total") * (0.75 * min_share)
    ).drop("total")


def estimate_daily_delay_quantiles(
    views: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from view time to record timestamp, per UTC day."""
    valid_views = views.where(
        F.col("ts").isNotNull() & F.col("viewtime").between(*VALID_EPOCH_MS_RANGE)
    )
    delay_ms = F.unix_millis("ts") - F.col("viewtime")
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    daily_stats = valid_views.groupBy(utc_date(F.col("ts")).alias("view_date")).agg(
        F.count("*").alias("views"),
        F.percentile_approx(
            delay_ms, list(percentiles.values()), int(1 / rank_error)
        ).alias("delays"),
    )
    return daily_stats.select(
        "view_date",
        "views",
        *[F.col("delays")[i].alias(name) for i, name in enumerate(percentiles)],
    )
