"""Models built on the pageview history. Predictive models train only on data before ``HOLDOUT_START``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.models.clusters import segment_visitors
from logwharf.models.forecast import forecast_hourly
from logwharf.models.next_page import fit_next_page, predict_next_page
from logwharf.models.page_rank import rank_pages
from logwharf.models.recommendations import recommend_pages
from logwharf.operators.counting import hourly_page_counts
from logwharf.operators.visits import extract_transitions
from logwharf.plans.inputs import InputTables
from logwharf.scratch import materialize

HOLDOUT_START = datetime(2025, 2, 24, tzinfo=UTC)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the page transition graph."""
    return rank_pages(InputTables(spark, data_dir).table("pageview_history"))


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next page for each transition in the holdout set."""
    views = InputTables(spark, data_dir).table("pageview_history")
    model = fit_next_page(extract_transitions(views.where(F.col("ts") < HOLDOUT_START)))
    return predict_next_page(
        extract_transitions(views.where(F.col("ts") >= HOLDOUT_START)), model
    ).selectExpr(
        "userid",
        "from_ts AS ts",
        "from_page AS pageid",
        "to_page AS actual_page",
        "predicted_page",
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per page for the holdout week."""
    views = (
        InputTables(spark, data_dir)
        .table("pageview_history")
        .dropna(subset=["pageid", "ts"])
    )
    hourly_counts = materialize(hourly_page_counts(views), "hourly_counts")
    forecast_with_actuals = forecast_hourly(hourly_counts, HOLDOUT_START).join(
        hourly_counts, ["pageid", "hour_start"], "left"
    )
    return forecast_with_actuals.select(
        "pageid", "hour_start", F.zeroifnull("count").alias("actual"), "forecast"
    )


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five pages to each visitor, excluding pages they viewed in the training period."""
    return recommend_pages(
        InputTables(spark, data_dir)
        .table("pageview_history")
        .where(F.col("ts") < HOLDOUT_START)
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into six segments by the distribution of pages they view."""
    return segment_visitors(
        InputTables(spark, data_dir).table("pageview_history"), segments=6
    )
