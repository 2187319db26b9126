"""Tests for word splitting, fingerprinting and the shared DataFrame helpers."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwharf.llm.tables import (
    find_connected_components,
    salted_join,
    with_row_numbers,
    deduplicate_by_doc_id,
    working_tables,
)
from logwharf.llm.texts import CHUNK_BYTES, CHUNK_ROWS, apply_text_udf
from logwharf.llm.words import Words
from logwharf.small_tables import create_local_df
from tests.llm.corpus import make_sliced_texts, make_docs_df
from tests.support import to_multiset, get_physical_plan

TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", "\0", " ", "\n", "abcdefgh"]), max_size=40
    ).map("".join)
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_are_split_per_text_and_hashed_by_content(texts):
    words = Words(make_sliced_texts(texts))
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    assert words.passages(words.bounds[:-1], words.bounds[1:]).to_pylist() == [
        " ".join(w).encode() for w in expected
    ]
    flat_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(flat_words, words.hashes, strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=30).map(" ".join)),
    st.integers(1, 3),
    st.integers(3, 6),
)
@settings(deadline=None)
def test_winnowing_covers_each_window_once_with_consistent_fingerprints(
    texts, gram, window
):
    words = Words(make_sliced_texts(texts))
    flat_words = " ".join(texts).split()
    fingerprint_by_ngram = {}
    num_covered = 0
    for fingerprint, start, stop in zip(*words.winnow(gram, window)):
        ngrams = [
            tuple(flat_words[offset : offset + window])
            for offset in range(start, stop - window + 1)
        ]
        assert len(set(ngrams)) == len(ngrams)
        assert all(
            fingerprint_by_ngram.setdefault(ngram, fingerprint) == fingerprint
            for ngram in ngrams
        )
        num_covered += len(ngrams)
    assert num_covered == sum(max(0, len(text.split()) - window + 1) for text in texts)


def test_chunks_respect_size_limits_and_contain_complete_valid_utf8_texts(spark):
    def describe_chunk(texts):
        return [len(texts)] * len(texts), [len(texts.data)] * len(texts), texts.strings

    invalid_utf8 = F.concat(
        F.repeat(F.lit("x"), F.when(F.col("id") < 9_000, 1).otherwise(9_999)),
        F.expr("string(X'FF')"),
    )
    chunk_info = apply_text_udf(
        describe_chunk, "rows long, bytes long, text string", invalid_utf8
    ).alias("seen")
    chunks = (
        spark.range(0, 9_300, 1, 1)
        .select(chunk_info)
        .select("seen.*")
        .distinct()
        .collect()
    )
    assert max(chunk.rows for chunk in chunks) == CHUNK_ROWS
    assert max(chunk.bytes for chunk in chunks) <= CHUNK_BYTES + 10_002
    assert {chunk.text for chunk in chunks} == {"x�", "x" * 9_999 + "�"}


def test_salted_join_matches_unsalted_join(spark, small_groups_are_hot):
    df = spark.range(90).selectExpr("id", "if(id < 30, 0, id % 25) AS key")
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("size")).where("key < 20")
    for how in ("inner", "left"):
        joined_df = salted_join(df, group_sizes_df, "key", ["id"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(
            df.join(group_sizes_df, "key", how)
        )


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(
    spark, small_groups_are_hot, monkeypatch
):
    monkeypatch.setattr("logwharf.llm.tables.MAX_HOT_GROUPS", 3)
    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("size"))
    assert to_multiset(salted_join(df, group_sizes_df, "key", ["id"])) == to_multiset(
        df.join(group_sizes_df, "key")
    )


def test_row_numbers_are_consecutive_within_groups_and_ordered_by_priority(spark):
    df = spark.range(300).selectExpr("id", "id % 2 AS side", "id % 3 AS priority")
    for side in (0, 1):
        actual = sorted(
            to_multiset(
                with_row_numbers(df, "id", ["side"], ["priority"]).where(
                    f"side = {side}"
                )["number", "priority"]
            )
        )
        assert actual == [(row_number, row_number // 50) for row_number in range(150)]


def test_finds_connected_components_of_shuffled_chain_and_star(
    spark, small_groups_are_hot
):
    chain = random.Random(1).sample(range(-5, 25), 30)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 120)
    ]
    with working_tables() as store:
        roots = to_multiset(
            find_connected_components(
                create_local_df(spark, edges * 2, "child long, parent long"), store
            )
        )
    assert roots == to_multiset(
        [(node, -5) for node in range(-4, 25)]
        + [(node, 100) for node in [*range(101, 120), 200]]
    )


def test_deduplicate_by_doc_id_keeps_max_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "d"),
    ]
    assert to_multiset(deduplicate_by_doc_id(make_docs_df(spark, rows))) == to_multiset(
        [(1, "b"), *rows[4:]]
    )
