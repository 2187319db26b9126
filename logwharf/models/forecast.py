"""Forecast hourly views per page from each page's baseline level and site-wide daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.times import HOUR, steps_since_epoch

HOURS_PER_WEEK = 168


def forecast_hourly(
    counts: DataFrame,
    start: datetime,
    training_weeks: int = 3,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return an hourly ``forecast`` for ``horizon_hours`` from ``start``, for every page in the training data.

    ``counts`` has a ``count`` per ``hour_start`` and ``pageid``; only the ``training_weeks`` before ``start`` are
    used. A page's average weekly views are distributed by site-wide day-of-week and hour-of-day shares.
    Pooling all pages into these 31 seasonal factors reduces noise in forecasts for low-traffic pages.
    """
    hour_start = F.col("hour_start")
    in_training_window = (
        hour_start >= start - training_weeks * HOURS_PER_WEEK * HOUR
    ) & (hour_start < start)
    training_df = counts.where(in_training_window).withColumns(
        _calendar_features(hour_start)
    )
    total_views = training_df.agg(F.sum("count")).scalar()

    def compute_shares(period: str) -> DataFrame:
        return training_df.groupBy(period).agg(
            (F.sum("count") / total_views).alias(f"{period}_share")
        )

    forecast_hours = F.sequence(
        F.lit(start), F.lit(start + (horizon_hours - 1) * HOUR), F.lit(HOUR)
    )
    baselines = training_df.groupBy("pageid").agg(
        (F.sum("count") / training_weeks).alias("weekly_views")
    )
    grid = baselines.withColumn("hour_start", F.explode(forecast_hours)).withColumns(
        _calendar_features(hour_start)
    )
    seasonal_df = grid.join(compute_shares("day"), "day", "left").join(
        compute_shares("hour"), "hour", "left"
    )
    return seasonal_df.selectExpr(
        "pageid",
        "hour_start",
        "zeroifnull(weekly_views * day_share * hour_share) AS forecast",
    )


def _calendar_features(timestamp: Column) -> dict[str, Column]:
    hour_of_week = F.pmod(steps_since_epoch(timestamp, HOUR), F.lit(HOURS_PER_WEEK))
    return {"day": F.floor(hour_of_week / 24), "hour": hour_of_week % 24}
