"""Recommend unseen pages based on their popularity among similar visitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.models.clusters import cluster_visitors
from logwharf.operators.joins import look_up
from logwharf.operators.ordered import top_per_group, with_row_number
from logwharf.scratch import materialize


def recommend_pages(
    views: DataFrame, top_n: int = 5, num_cohorts: int = 12, seed: int = 1
) -> DataFrame:
    """Return each visitor's ``top_n`` unseen pages among those viewed by others, ranked by ``place``.

    Visitors are clustered into cohorts, and all pages are ranked once per cohort. For a visitor who has seen
    m pages, only the cohort's first m + ``top_n`` pages are candidates. The selection is therefore exact, and
    its cost scales with the number of views rather than visitors times pages.
    """
    seen_pages = materialize(
        views.select("userid", "pageid").dropna().distinct(), "seen_pages"
    )
    page_reach = materialize(
        seen_pages.groupBy("pageid").agg(F.count("*").alias("reach")), "page_reach"
    )
    user_cohorts = _assign_cohorts(seen_pages, page_reach, num_cohorts, seed)
    rank_limits = seen_pages.groupBy("userid").agg(
        (F.count("*") + top_n).alias("depth")
    )
    rankings = materialize(
        _rank_pages_by_cohort(
            seen_pages.join(user_cohorts, "userid"), page_reach, num_cohorts
        ),
        "page_rankings",
    )
    candidate_ranks = user_cohorts.join(rank_limits, "userid").selectExpr(
        "userid", "cohort", "explode(sequence(0L, depth - 1)) AS rank"
    )
    candidates = look_up(candidate_ranks, rankings, ["cohort", "rank"], "inner")
    unseen_pages = candidates.join(seen_pages, ["userid", "pageid"], "left_anti")
    return top_per_group(unseen_pages, ["userid"], ["rank"], top_n).select(
        "userid", "place", "pageid"
    )


def _assign_cohorts(
    seen_pages: DataFrame, page_reach: DataFrame, num_cohorts: int, seed: int
) -> DataFrame:
    """Cluster visitors, down-weighting popular pages and L2-normalizing vectors to factor out activity volume."""
    weights = look_up(seen_pages, page_reach, ["pageid"], "inner").withColumn(
        "weight", 1 / F.sqrt("reach")
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2))
    return cluster_visitors(weights, l2_norm, num_cohorts, seed).selectExpr(
        "userid", "cluster AS cohort"
    )


def _rank_pages_by_cohort(
    seen_by_cohort: DataFrame, page_reach: DataFrame, num_cohorts: int
) -> DataFrame:
    """Rank every page for each cohort by its visitor count in that cohort, then by its overall visitor count."""
    visitor_counts = seen_by_cohort.groupBy("cohort", "pageid").agg(
        F.count("*").alias("fans")
    )
    cohort_pages = page_reach.withColumn(
        "cohort", F.explode(F.sequence(F.lit(0), F.lit(num_cohorts - 1)))
    )
    scored_df = cohort_pages.join(visitor_counts, ["cohort", "pageid"], "left")
    # The hash splits the long tail of pages with tied counts into blocks.
    block = F.expr("struct(-zeroifnull(fans), -reach, pmod(xxhash64(pageid), 256))")
    return with_row_number(
        scored_df, ["cohort"], [block, "pageid"], block, "rank"
    ).select("cohort", "rank", "pageid")
