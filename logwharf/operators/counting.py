"""Exact counts. All use map-side partial aggregation, so hot keys add no extra cost."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.text import tokens
from logwharf.functions.times import HOUR, floor_time, to_micros, utc_date
from logwharf.operators.ordered import top_per_group


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row ``count`` per key."""
    return df.groupBy(*keys).count()


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """Return one row with the ``matches`` and ``total`` counts, and their ratio times ``scale`` as ``rate``."""
    counts = df.agg(F.count_if(predicate).alias("matches"), F.count("*").alias("total"))
    return counts.withColumn(
        "rate", F.try_divide(F.col("matches") * float(scale), F.col("total"))
    )


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one row per word, replacing it with a ``value`` column."""
    return lines.withColumn("value", F.explode(tokens(F.col("line_text")))).drop(
        "line_text"
    )


def tumbling_word_counts(
    lines: DataFrame, duration: timedelta, start_col: str
) -> DataFrame:
    """Count words in tumbling windows over ``received_at``, with the window start in ``start_col``."""
    windowed_df = lines.select(
        floor_time(F.col("received_at"), duration).alias(start_col), "line_text"
    )
    return count_by(explode_words(windowed_df), start_col, "value")


def sliding_word_counts(
    lines: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Count words in sliding windows over ``received_at`` with the given ``duration`` and ``slide`` interval."""
    window = F.window(
        "received_at",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    return count_by(
        explode_words(lines).select(window.start.alias("window_start"), "value"),
        "window_start",
        "value",
    )


def hourly_page_counts(views: DataFrame) -> DataFrame:
    """Return the view ``count`` per UTC ``hour_start`` and page."""
    return count_by(views, floor_time(F.col("ts"), HOUR).alias("hour_start"), "pageid")


def top_pages_per_day(views: DataFrame, count: int = 10) -> DataFrame:
    """Return the most viewed pages per UTC day, with exact counts of ``views`` and distinct ``visitors``."""
    daily_counts = (
        views.dropna(subset=["pageid", "ts"])
        .groupBy(utc_date(F.col("ts")).alias("view_date"), "pageid")
        .agg(F.count("*").alias("views"), F.count_distinct("userid").alias("visitors"))
    )
    top_pages = top_per_group(
        daily_counts, ["view_date"], [F.desc("views"), "pageid"], count
    )
    return top_pages.select("view_date", "place", "pageid", "views", "visitors")
