"""Sparse linear classifiers over hashed features, fitted on a bounded sample and applied on executors."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from logwharf.llm.segments import (
    to_list_array,
    lengths_to_bounds,
    concat_ranges,
    reduce_segments,
)
from logwharf.llm.tables import hash_bucket
from logwharf.llm.texts import TextBatch, apply_text_udf

# The feature index and the row index within a batch are packed into one 32-bit sort key.
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseRows":
        starts = self.bounds[:-1][mask]
        stops = self.bounds[1:][mask]
        entries = concat_ranges(starts, stops)
        return SparseRows(
            lengths_to_bounds(stops - starts),
            self.features[entries],
            self.values[entries],
        )

    def unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given ``values``, L2-normalized per row. The values must be positive."""
        norms = np.sqrt(reduce_segments(np.add, values * values, self.bounds))
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))


def count_features(
    num_rows: int, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
) -> SparseRows:
    """Count features from (row indices, unsigned hashes) pairs. A hash's top bits are its feature index."""
    keys = np.concatenate(
        [
            row_ids.astype(np.uint32, copy=False) << FEATURE_BITS
            | (hashes >> 8 * hashes.itemsize - FEATURE_BITS).astype(
                np.uint32, copy=False
            )
            for row_ids, hashes in occurrences
        ]
    )
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    run_bounds = np.flatnonzero(is_boundary)
    unique_keys = keys[run_bounds[:-1]]
    bounds = np.searchsorted(
        unique_keys, np.arange(num_rows + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return SparseRows(
        bounds,
        (unique_keys & FEATURES - 1).view(np.int32),
        np.diff(run_bounds).astype(np.float32),
    )


def sample_examples(
    labelled_df: DataFrame,
    rate: Column,
    max_rows: int,
    featurize: Callable[[TextBatch], SparseRows],
) -> tuple[SparseRows, pa.Array]:
    """Return the features and ``label`` of at most ``max_rows`` documents, each sampled with probability ``rate``.

    Sampling uses a hash of id and text, so the sample and its order do not depend on partitioning.
    """

    def featurize_batch(texts: TextBatch) -> list[pa.Array]:
        rows = featurize(texts)
        return [
            to_list_array(rows.features, rows.bounds),
            to_list_array(rows.values, rows.bounds),
        ]

    sampled_df = labelled_df.withColumn(
        "draw", hash_bucket(1 << 52, "doc_id", "text") / (1 << 52) / rate
    ).where("draw < 1")
    sparse_row = apply_text_udf(
        featurize_batch, "features array<int>, values array<float>", "text"
    )
    examples_df = sampled_df.select("draw", "label", sparse_row.alias("row")).select(
        "draw", "label", "row.*"
    )
    sample = examples_df.orderBy("draw", "label").limit(max_rows).toArrow()
    features, values, labels = (
        sample[name].combine_chunks() for name in ("features", "values", "label")
    )
    bounds = lengths_to_bounds(features.value_lengths().to_numpy())
    return (
        SparseRows(bounds, features.flatten().to_numpy(), values.flatten().to_numpy()),
        labels,
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LinearModel:
    """Sparse linear model with ``weights`` of shape (features, classes). Unlisted features have zero weight."""

    features: np.ndarray
    weights: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        feature_to_index = np.full(FEATURES, -1, np.int32)
        feature_to_index[self.features] = np.arange(len(self.features))
        indices = feature_to_index.take(rows.features)
        active = np.flatnonzero(indices >= 0)
        indices, values, bounds = (
            indices[active],
            rows.values[active],
            np.searchsorted(active, rows.bounds),
        )
        return np.column_stack(
            [
                reduce_segments(np.add, column[indices] * values, bounds)
                for column in self.weights.T
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer for multinomial logistic regression (McMahan et al., 2013).

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` and ``l2`` are
    the elastic-net penalties; ``l1`` induces sparsity. The accumulators ``z`` and ``n`` follow the paper's notation.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, rows: SparseRows, targets: np.ndarray, train_indices: np.ndarray
    ) -> LinearModel:
        """Fit on the rows at ``train_indices``, in order. ``targets`` holds each row's class probabilities."""
        seen = np.zeros(FEATURES, bool)
        seen[rows.features] = True
        feature_to_index = np.cumsum(seen) - 1
        z, sqrt_n = np.zeros((2, seen.sum(), targets.shape[1]))
        for row in np.tile(train_indices, self.epochs):
            entries = slice(rows.bounds[row], rows.bounds[row + 1])
            indices = feature_to_index[rows.features[entries]]
            values = rows.values[entries]
            row_z = z.take(indices, axis=0)
            row_sqrt_n = sqrt_n.take(indices, axis=0)
            weights = self._weights(row_z, row_sqrt_n)
            gradient = np.outer(values, softmax(values @ weights) - targets[row])
            sqrt_n[indices] = new_sqrt_n = np.sqrt(
                row_sqrt_n * row_sqrt_n + gradient * gradient
            )
            z[indices] = (
                row_z + gradient - (new_sqrt_n - row_sqrt_n) / self.alpha * weights
            )
        weights = self._weights(z, sqrt_n)
        is_nonzero = weights.any(axis=1)
        return LinearModel(np.flatnonzero(seen)[is_nonzero], weights[is_nonzero])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
