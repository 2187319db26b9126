"""Tests for substring deduplication against a brute-force reference that stores every window."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logwharf.llm.substring_dedup import deduplicate_substrings
from logwharf.llm.suffix_automaton import build_automaton, unpack_automaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_dedup(docs, window):
    seen = set()
    for doc_id, text in sorted(docs):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduplicated.decode()


def assert_matches_brute_force(spark, docs, window, **kwargs):
    rows = deduplicate_substrings(
        make_docs_df(spark, docs), window, keep_spacing=False, **kwargs
    ).collect()
    assert sorted(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in rows
    ) == list(brute_force_dedup(docs, window))
    assert all(
        sum(stop - start for start, stop in row.spans) == row.n_removed for row in rows
    )


@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_matching_statistics_equal_longest_match_lengths(reference, query):
    def longest_match_length(text, stop, haystack):
        return max(
            length
            for length in range(stop + 1)
            if text[stop - length : stop] in haystack
        )

    automaton, self_match_lengths = build_automaton(reference)
    assert self_match_lengths == [
        longest_match_length(reference, end + 1, reference[:end])
        for end in range(len(reference))
    ]
    query_match_lengths = unpack_automaton(automaton.pack()).matching_statistics(query)
    assert query_match_lengths == [
        longest_match_length(query, end + 1, reference) for end in range(len(query))
    ]


def test_matches_brute_force_on_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 60).split()
    long_text = generate_text(2, 200_000)
    overlap_sizes = [19, 60, 20, 19, 45]
    texts = [
        f"{generate_text(100 + size, 15)} {' '.join(passage[:size])}\n{generate_text(200 + size, 15)}"
        for size in overlap_sizes
    ]
    texts += [
        texts[1],
        "ha " * 20,
        "ho " * 21,
        f"{generate_text(3, 25)} and\t{generate_text(3, 25)}",
        long_text,
        long_text[-900:],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts, -3)), 20)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_small_vocabulary_matches_brute_force_across_shards_and_blocks(
    spark, small_groups_are_hot, broadcast_bytes
):
    rng = random.Random(broadcast_bytes)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(120)]
    texts += [max(texts, key=len)] * 60
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    assert_matches_brute_force(
        spark, docs, 8, shard_words=60, broadcast_bytes=broadcast_bytes
    )


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "A"),
        (2, " x\n\na  b c\ty  z "),
        (3, "w a b c"),
    ]
    rows += [(None, "a b c"), (4, None)]
    deduplicated = deduplicate_substrings(
        with_conflicting_columns(make_docs_df(spark, rows)), 3
    ).collect()
    assert to_multiset(
        [(row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in deduplicated]
    ) == to_multiset(
        [
            (1, "a b c", ()),
            (2, " x\n\ny  z ", ((1, 4),)),
            (3, "w ", ((1, 4),)),
            (None, "a b c", ()),
            (4, "", ()),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_docs_df(spark, [])).collect() == []
