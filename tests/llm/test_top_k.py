"""Tests for exact top-k search against a brute-force reference that sorts all scores."""

import math
import random

import pytest
from pyspark.errors import PythonException

from logwharf.llm.top_k import quantize, top_k
from tests.llm.corpus import make_docs_df, with_conflicting_columns
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        other_candidates = [
            (vec_id, vector)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in other_candidates
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def assert_matches_brute_force(spark, queries, candidates, k, **kwargs):
    input_dfs = (
        with_conflicting_columns(make_docs_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    assert to_multiset(top_k(*input_dfs, k, **kwargs)) == to_multiset(
        list(brute_force_top_k(queries, candidates, k))
    )


def test_handles_tied_scores_with_multiple_query_blocks(spark):
    rng = random.Random(1)
    rows = [
        (
            vec_id,
            [40] * 6 if vec_id % 3 == 0 else [rng.randint(-40, 40) for _ in range(6)],
        )
        for vec_id in range(-50, 550)
    ]
    assert_matches_brute_force(spark, rows[::25], rows, 10, block_queries=10)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
        (6, [0, 0, 5] * 999),
    ]
    assert_matches_brute_force(spark, rows, rows, 10)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(vec_id, [2**30, vec_id % 5]) for vec_id in range(12)]
    assert_matches_brute_force(spark, rows[1:3], rows, 4)


def test_raises_on_score_overflow(spark):
    vectors_df = make_docs_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="does not fit"):
        top_k(vectors_df, vectors_df, 1)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 3)
    assert_matches_brute_force(spark, [(1, [1])], [], 3)
    assert_matches_brute_force(spark, [(1, [1])], [(1, [1])], 3)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = make_docs_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    quantized = sorted(
        embeddings_df.select("vec_id", quantize("embedding", 1024)).collect()
    )
    assert [vector for _, vector in quantized] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
