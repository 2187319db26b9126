"""Tests for benchmark decontamination against a brute-force search for every window of every benchmark item."""

import random
import re

import pytest

from logwharf.llm import decontamination
from logwharf.llm.decontamination import drop_contaminated, find_contamination
from logwharf.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(docs, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text) if item_id is not None else []
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words, hit_positions, matched_item_ids = split_words(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        spans = zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
        yield doc_id, len(words), len(hit_positions), tuple(spans), tuple(
            sorted(matched_item_ids)
        )


def assert_matches_brute_force(spark, docs, items, window=10, gram=6):
    input_dfs = (
        with_conflicting_columns(df)
        for df in (make_docs_df(spark, docs), make_docs_df(spark, items, ITEM_SCHEMA))
    )
    rows = find_contamination(*input_dfs, window, gram).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        list(brute_force_overlap(docs, items, window))
    )


def test_handles_injected_passages_short_items_and_edge_cases(spark):
    passage = generate_text(1, 30).split()
    items = [
        (1, " ".join(passage)),
        (1, generate_text(2, 12)),
        (10, " ".join(passage[5:17])),
        (2, "Tiny É"),
        (3, "😀"),
    ]
    items += [(4, None), (5, "?!"), (None, "x"), (2, "Tiny É")]
    texts = [
        f"{generate_text(50 + start, 7)} {' '.join(passage[start : start + 10])} {generate_text(start, 7)}"
        for start in range(21)
    ]
    texts += [" ".join(passage[:9]), ",\n".join(passage).title(), "TINY-É tiny é"]
    texts += [f"{generate_text(3, 200_000)} {generate_text(2, 12)}"]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts + EDGE_CASE_TEXTS),
            (None, texts[0]),
            (0, texts[0]),
            (0, "clean"),
        ],
        items,
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_finds_dense_overlaps_with_three_word_vocabulary(
    spark, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
        monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(4, 40))) for _ in range(215)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts[15:] + texts[:1] * 100)),
        list(enumerate(texts[:15])),
        window=7,
        gram=3,
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words"), (2, None)], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None), (3, "")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*clean_rows, (1, "the leak"), (None, "a leak")])
    )
    decontaminated_df = drop_contaminated(
        docs_df, make_docs_df(spark, [(1, "leak")], ITEM_SCHEMA)
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert to_multiset(decontaminated_df["doc_id", "text"]) == to_multiset(clean_rows)
