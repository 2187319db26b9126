"""Predict a visitor's next page from the current one using a first-order Markov model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.joins import look_up
from logwharf.operators.ordered import top_per_group
from logwharf.operators.visits import count_transitions
from logwharf.scratch import materialize


def fit_next_page(training_transitions: DataFrame) -> DataFrame:
    """Return the most frequent next page per ``from_page`` as ``predicted_page``. Ties go to the smallest page id.

    The row with a null ``from_page`` holds the most frequent next page overall, the fallback for pages with no
    observed outgoing transitions.
    """
    transition_counts = (
        count_transitions(training_transitions)
        .groupingSets([["from_page", "to_page"], ["to_page"]], "from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )
    top_transitions = top_per_group(
        transition_counts, ["from_page"], [F.desc("moves"), "to_page"], 1
    )
    return materialize(
        top_transitions.select("from_page", F.col("to_page").alias("predicted_page")),
        "next_page",
    )


def predict_next_page(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_page`` to rows with a ``from_page``. It is null only if the model is empty."""
    fallback = (
        model.where(F.col("from_page").isNull()).select("predicted_page").scalar()
    )
    predictions = look_up(transitions, model, ["from_page"], "left")
    return predictions.withColumn(
        "predicted_page", F.coalesce("predicted_page", fallback)
    )
