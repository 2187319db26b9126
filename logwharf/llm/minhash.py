"""Word shingling, MinHash LSH banding (Broder, 1997), and exact Jaccard similarity."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwharf.llm.segments import lengths_to_bounds, segment_ids, reduce_segments
from logwharf.llm.texts import TextBatch
from logwharf.llm.words import Words, ngram_hashes, ngram_starts, mix64

# N-grams in more than 1/divisor of the sets are counted by matrix multiplication; rarer ones are paired directly.
_DENSE_THRESHOLD_DIVISOR = 32
_MATRIX_CELLS = 1 << 22


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band that still reach ``recall`` at ``threshold``, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


def hash_shingles(strings: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased ``n``-word shingle hashes and per-text bounds. Shorter texts are padded to one shingle."""
    words = Words(TextBatch(pc.utf8_lower(strings)))
    padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    counts = words.counts + padding
    starts = ngram_starts(lengths_to_bounds(counts), n)
    return ngram_hashes(padded, n)[starts], lengths_to_bounds(
        np.maximum(counts - n + 1, 0)
    )


def band_hashes(hashes: np.ndarray, bounds: np.ndarray, banding: Banding) -> np.ndarray:
    """Return the LSH band hashes as an array of shape (sets, bands)."""
    high_bits = (hashes >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.array(
        [reduce_segments(np.minimum, high_bits * mult, bounds) for mult in multipliers],
        np.uint64,
    )
    salted = mix64(signatures << 32 | multipliers[:, None])
    return ngram_hashes(salted.reshape(banding.rows, banding.bands, -1), banding.rows)[
        0
    ].T.view(np.int64)


def pairwise_jaccard(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity matrix for a bounded number of non-empty sets."""
    num_sets, (_, ngram_ids, set_ids) = len(bounds) - 1, memberships(hashes, bounds)
    sizes = np.bincount(set_ids, minlength=num_sets)
    frequencies = np.bincount(ngram_ids)
    is_dense = frequencies > max(1, num_sets // _DENSE_THRESHOLD_DIVISOR)
    dense_mask = is_dense[ngram_ids]
    rare_mask = (~is_dense & (frequencies > 1))[ngram_ids]
    overlaps = _dense_overlaps(
        (np.cumsum(is_dense) - 1)[ngram_ids[dense_mask]], set_ids[dense_mask], num_sets
    )
    _add_rare_overlaps(overlaps, ngram_ids[rare_mask], set_ids[rare_mask])
    np.fill_diagonal(overlaps, sizes)
    return np.divide(overlaps, sizes[:, None] + sizes - overlaps, out=overlaps)


def compute_centroid_similarities(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return a hash of the centroid (n-grams in over half the sets) and each set's Jaccard similarity to it."""
    num_sets, (unique_hashes, ngram_ids, set_ids) = len(bounds) - 1, memberships(
        hashes, bounds
    )
    in_centroid = np.bincount(ngram_ids) > num_sets / 2
    sizes = np.bincount(set_ids, minlength=num_sets)
    overlaps = np.bincount(set_ids[in_centroid[ngram_ids]], minlength=num_sets)
    return int(unique_hashes[in_centroid].view(np.int64).sum()), overlaps / (
        sizes + in_centroid.sum() - overlaps
    )


def memberships(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique n-gram hashes and the deduplicated (n-gram id, set id) pairs, sorted by n-gram."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_ids = segment_ids(bounds, np.int32)[order]
    is_new_ngram = np.append(True, hashes[1:] != hashes[:-1])
    is_new_pair = is_new_ngram | np.append(True, set_ids[1:] != set_ids[:-1])
    return (
        hashes[is_new_ngram],
        np.cumsum(is_new_ngram[is_new_pair]) - 1,
        set_ids[is_new_pair],
    )


def _dense_overlaps(
    ngram_ids: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    overlaps = np.zeros((num_sets, num_sets))
    step = _MATRIX_CELLS // num_sets
    num_ngrams = ngram_ids.max(initial=-1) + 1
    for start in range(0, num_ngrams, step):
        entries = slice(*np.searchsorted(ngram_ids, [start, start + step]))
        incidence = np.zeros((num_sets, min(step, num_ngrams - start)), np.float32)
        incidence[set_ids[entries], ngram_ids[entries] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _add_rare_overlaps(
    overlaps: np.ndarray, ngram_ids: np.ndarray, set_ids: np.ndarray
) -> None:
    for offset in range(1, len(overlaps) // _DENSE_THRESHOLD_DIVISOR):
        matches = np.flatnonzero(ngram_ids[offset:] == ngram_ids[:-offset])
        np.add.at(overlaps, (set_ids[matches], set_ids[matches + offset]), 1)
        np.add.at(overlaps, (set_ids[matches + offset], set_ids[matches]), 1)
