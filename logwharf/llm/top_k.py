"""Exact top-k inner product search, using histogram-based selection to avoid sorting or shuffling all scores.

Each pass scores every candidate and builds a histogram per query. The merged histograms identify the bin that
contains the k-th score, and the next pass narrows the search to that bin. Once the bin width is 1, a final pass
keeps the scores at or above that threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.llm.tables import with_row_numbers, working_tables
from logwharf.llm.texts import Columns, map_batches
from logwharf.scratch import new_scratch_path

BINS = 256
# Number of query-candidate pairs a task scores at a time.
TILE_SCORES = 1 << 20
# Exclusive limit on absolute scores, so the width of any score range also fits in 64 bits.
SCORE_LIMIT = 1 << 62

_NO_SCORE = np.iinfo(np.int64).min
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize components as ``floor(scale * x)``. Return null for a null vector or a null or non-finite component."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_queries: int = 2_048
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches its own id. Queries are broadcast
    in blocks of ``block_queries``, which bounds memory use and avoids shuffling the candidates.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, duplicate rows are
    retained, and other columns are ignored. If either input is empty, so is the result. The job fails instead of
    silently overflowing if an absolute score reaches ``SCORE_LIMIT``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    output_path = new_scratch_path(spark, "top_k")
    with working_tables() as materialize:
        candidates = materialize(_filter_valid_vectors(candidates))
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
        )
        max_norm = candidates.agg(F.sqrt(F.max(squared_norm))).first()[0]
        indexed_queries = materialize(
            with_row_numbers(_filter_valid_vectors(queries), "vec_id")
        )
        block_offsets = range(0, indexed_queries.count(), block_queries)
        if max_norm is None or not block_offsets:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        for offset in block_offsets:
            rows = indexed_queries.where(
                F.col("number").between(offset, offset + block_queries - 1)
            ).toArrow()
            block = _QueryBlock(
                rows["vec_id"].to_numpy(),
                _to_matrix(rows["vector"].combine_chunks()),
                max_norm,
            )
            _select_top_k(
                block, candidates, _find_kth_scores(block, candidates, k), k
            ).write.mode("append").parquet(output_path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    vectors: np.ndarray
    longest_candidate: float

    def reach(self) -> np.ndarray:
        """Return the Cauchy-Schwarz upper bound on each query's absolute score."""
        bound = (
            np.linalg.norm(self.vectors, axis=1) * self.longest_candidate * (1 + 1e-9)
            + 1
        )
        return np.minimum(
            np.minimum(bound, SCORE_LIMIT).astype(np.int64), SCORE_LIMIT - 1
        )

    def score(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate ids and score matrix (one row per query) for each tile."""
        float_vectors = self.vectors.astype(float)
        tile_size = max(1, TILE_SCORES // len(self.ids))
        doubles_are_exact = self.reach().max() < 1 << 53
        for tile in (
            batch.slice(offset, tile_size)
            for batch in batches
            for offset in range(0, len(batch), tile_size)
        ):
            ids = tile["vec_id"].to_numpy()
            vectors = _to_matrix(tile["vector"])
            common_dims = min(vectors.shape[1], self.vectors.shape[1])
            is_self_match = self.ids[:, None] == ids
            scores = float_vectors[:, :common_dims] @ vectors[:, :common_dims].T.astype(
                float
            )
            if not doubles_are_exact:
                if (np.abs(scores[~is_self_match]) >= SCORE_LIMIT).any():
                    raise OverflowError(
                        "an inner product does not fit 63 bits; quantize with a smaller scale"
                    )
                scores = self.vectors[:, :common_dims] @ vectors[:, :common_dims].T
            scores = scores.astype(np.int64)
            scores[is_self_match] = _NO_SCORE
            yield ids, scores


def _find_kth_scores(block: _QueryBlock, candidates: DataFrame, k: int) -> np.ndarray:
    """Return each query's k-th highest score, or a lower bound on its scores if it has fewer than ``k``."""
    high = block.reach()
    low = -high
    remaining_k = np.full(len(high), k)
    query_idx = np.arange(len(high))
    while (low < high).any():
        width = (high - low) // BINS + 1
        partial_counts = map_batches(
            candidates,
            partial(_compute_score_histogram, block, low, high, width),
            "cell long, count long",
        )
        merged_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(high), BINS), np.int64)
        counts.flat[merged_counts["cell"].to_numpy()] = merged_counts[
            "count"
        ].to_numpy()
        counts_at_or_above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        kth_bin = np.maximum(
            (counts_at_or_above >= remaining_k[:, None]).sum(axis=1) - 1, 0
        )
        remaining_k = remaining_k - (counts_at_or_above - counts)[query_idx, kth_bin]
        low = low + kth_bin * width
        high = np.minimum(high, low + width - 1)
    return low


def _compute_score_histogram(
    block: _QueryBlock,
    low: np.ndarray,
    high: np.ndarray,
    width: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    counts = np.zeros(len(low) * BINS, np.int64)
    for _, scores in block.score(batches):
        in_range = (scores >= low[:, None]) & (scores <= high[:, None])
        query_idx = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
        counts += np.bincount(
            query_idx * BINS + (scores[in_range] - low[query_idx]) // width[query_idx],
            minlength=len(counts),
        )
    yield np.flatnonzero(counts), counts[counts > 0]


def _select_top_k(
    block: _QueryBlock, candidates: DataFrame, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Rank scores at or above their query's threshold. A task emits at most ``k`` rows per query, even with ties."""

    def partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matches = np.zeros((3, 0), np.int64)
        for ids, scores in block.score(batches):
            query_idx, candidate_idx = np.nonzero(scores >= thresholds[:, None])
            matches = np.hstack(
                [
                    matches,
                    [ids[candidate_idx], -scores[query_idx, candidate_idx], query_idx],
                ]
            )
            matches = matches[:, np.lexsort(matches)]
            matches = matches[
                :,
                np.arange(matches.shape[1]) - np.searchsorted(matches[2], matches[2])
                < k,
            ]
        ids, negated_scores, query_idx = matches
        yield query_idx, block.ids[query_idx], ids, -negated_scores

    matches_df = map_batches(
        candidates,
        partition_top_k,
        "query long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
