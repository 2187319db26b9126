"""Tests for balanced sharding: even row counts, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.udf import UserDefinedFunction

from logwharf.llm.queries import document_shards
from logwharf.llm.sharding import (
    assign_balanced_shards,
    build_group_edges,
    compute_move_quotas,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def assert_balanced(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert {counts[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }


def test_duplicate_texts_share_a_shard(spark, tmp_path):
    texts = [
        *(f"text {i % 150}" for i in range(330)),
        *map(str, range(400)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
    ]
    with_conflicting_columns(make_docs_df(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = document_shards(spark, str(tmp_path)).collect()
    shards_by_text = defaultdict(set)
    assert_balanced(rows, 16)
    encoded = [(text or "").encode() for text in texts]
    actual = [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ]
    assert sorted(actual) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in enumerate(encoded)
    ]
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_skewed_group_fills_one_shard_and_overflows(spark, small_groups_are_hot):
    docs_df = make_docs_df(
        spark,
        [(doc_id, "hot" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(240)],
    )
    rows = assign_balanced_shards(
        docs_df, build_group_edges(docs_df, "text"), 8
    ).collect()
    assert_balanced(rows, 8)
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) == 30


def test_sharding_needs_neither_arrow_nor_python_workers(
    spark, tmp_path, monkeypatch, small_groups_are_hot
):
    docs_df = make_docs_df(
        spark, [(doc_id, "hot" if doc_id < 6 else str(doc_id)) for doc_id in range(160)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("toArrow", "toPandas", "mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(type(docs_df), name, None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    monkeypatch.setattr(UserDefinedFunction, "__call__", None)
    rows = document_shards(spark, str(tmp_path)).collect()
    assert_balanced(rows, 16)
    assert len({row.shard for row in rows if row.doc_id < 6}) == 1


def test_colocates_communities_when_all_shards_are_full(spark):
    doc_ids = random.Random(1).sample(range(1_000), 160)
    edges = [
        pair
        for start in range(0, 160, 8)
        for pair in combinations(doc_ids[start : start + 8], 2)
    ]
    docs_df = make_docs_df(spark, [(doc_id, "") for doc_id in doc_ids])
    edges_df = make_docs_df(spark, edges, "src long, dst long")
    rows = assign_balanced_shards(docs_df, edges_df, 4, max_sweeps=4).collect()
    assert_balanced(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    # For comparison, random assignment cuts 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.3 * len(edges)


def test_preserves_rows_with_irregular_ids_and_edges(spark):
    input_rows = [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, None),
        (3, "c"),
        (-4, "d"),
    ]
    edges_df = make_docs_df(
        spark,
        [(3, -4), (-4, 3), (3, 3), (1, 2), (2, 99), (None, 2)],
        "src long, dst long",
    )
    sharded_df = assign_balanced_shards(
        with_conflicting_columns(make_docs_df(spark, input_rows)), edges_df, 3
    )
    rows = sharded_df.collect()
    assert_balanced(rows, 3)
    assert sorted(sharded_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    )
    assert to_multiset(
        [(row.doc_id, row.text, row.number) for row in rows]
    ) == to_multiset([(*row, "extra") for row in input_rows])
    assert len({row.shard for row in rows if row.doc_id in (3, -4)}) == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = make_docs_df(spark, [])
    assert (
        assign_balanced_shards(
            empty_df, build_group_edges(empty_df, "text"), 4
        ).collect()
        == []
    )


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda shards: tuple(shards[:2])),
        st.integers(1, 9),
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_move_quotas_never_exceed_shard_capacity(requested_moves, free_slots):
    quotas = compute_move_quotas(requested_moves, free_slots)
    assert all(0 < quota <= requested_moves[pair] for pair, quota in quotas.items())
    for shard, num_free in enumerate(free_slots):
        assert (
            sum(
                quota * ((dst == shard) - (src == shard))
                for (src, dst), quota in quotas.items()
            )
            <= num_free
        )
