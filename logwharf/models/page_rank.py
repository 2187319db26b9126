"""Weighted PageRank over the page transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.joins import look_up
from logwharf.operators.visits import with_previous_view, count_transitions
from logwharf.scratch import materialize
from logwharf.session import cached, overridden
from logwharf.small_tables import estimate_size_bytes

# Iterations per job, after which the scores are materialized and checked for convergence.
ITERATIONS_PER_CHECK = 12
GRAPH_BYTES_PER_TASK = 16 << 20


def rank_pages(
    views: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each page's ``score``, its stationary probability in a random walk over page transitions.

    The walk teleports to a random page with probability ``1 - damping``, and always from a dangling node.
    Iteration stops when the L1 change in scores between checks is below ``tolerance``. The links are partitioned
    and cached once, so an iteration only shuffles partial sums of scores.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(count_transitions(with_previous_view(views)), "page_graph")
    endpoints = edges.selectExpr(
        "stack(2, from_page, moves, to_page, 0L) AS (pageid, moves)"
    ).dropna()
    pages = materialize(
        endpoints.groupBy("pageid").agg(F.sum("moves").alias("outgoing")), "pages"
    )
    edges_with_totals = look_up(
        edges.withColumnRenamed("from_page", "pageid"), pages, ["pageid"], "inner"
    )
    # Add zero-weight self-loops so pages with no incoming edges are not dropped.
    links = edges_with_totals.selectExpr(
        "pageid", "to_page", "moves / outgoing AS share"
    )
    links = links.union(pages.selectExpr("pageid", "pageid AS to_page", "0D"))

    num_partitions = estimate_size_bytes(edges) // GRAPH_BYTES_PER_TASK + 1
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(views.sparkSession, shuffle_conf), cached(
        links.repartition(num_partitions, "pageid")
    ) as cached_links:
        return _iterate_until_converged(pages, cached_links, damping, tolerance)


def _iterate_until_converged(
    pages: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration. Dangling mass is fixed between checks, and each check normalizes scores to sum to 1."""
    page_count, dangling_count = pages.selectExpr(
        "count(*)", "count_if(outgoing = 0)"
    ).first()
    scores = pages.withColumn("score", F.lit(1.0))
    total_mass = page_count
    dangling_mass = dangling_count
    delta = page_count
    while delta >= tolerance:
        prev_scores = scores = scores.select(
            "pageid", "outgoing", (F.col("score") / total_mass).alias("score")
        )
        teleport_prob = (
            1 - damping + damping * dangling_mass / total_mass
        ) / page_count
        for _ in range(ITERATIONS_PER_CHECK):
            contributions = links.join(scores.hint("shuffle_hash"), "pageid").groupBy(
                F.col("to_page").alias("pageid")
            )
            scores = contributions.agg(
                F.expr(f"{teleport_prob}D + {damping}D * sum(score * share) AS score")
            )
        scores = materialize(
            scores.join(prev_scores.withColumnRenamed("score", "previous"), "pageid"),
            "page_scores",
        )
        agg_exprs = [
            "sum(score)",
            "sum(IF(outgoing = 0, score, 0))",
            "sum(abs(score - previous))",
        ]
        total_mass, dangling_mass, delta = scores.selectExpr(*agg_exprs).first()
    return scores.select(
        "pageid", F.try_divide("score", F.lit(total_mass)).alias("score")
    )
