"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from logwharf.llm.jaccard_join import JaccardJoin
from logwharf.llm.minhash import Banding, band_hashes, choose_banding, pairwise_jaccard
from logwharf.llm.queries import similar_documents
from logwharf.llm.segments import lengths_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_links(docs):
    shingles_by_doc = {}
    for doc_id, text in sorted(docs):
        if words := (text or "").lower().encode().split():
            shingles_by_doc[doc_id] = {
                hash(tuple(words[start : start + 5]))
                for start in range(max(1, len(words) - 4))
            }
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                yield right_id, left_id, overlap / (len(left) + len(right) - overlap)


def brute_force_classes(docs):
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    link_counts = dict.fromkeys(dict(docs), 0)
    for right_id, left_id, _ in brute_force_links(docs):
        link_counts[right_id], link_counts[left_id] = (
            link_counts[right_id] + 1,
            link_counts[left_id] + 1,
        )
        merged = clusters[right_id] | clusters[left_id]
        clusters.update(dict.fromkeys(merged, merged))
    return to_multiset(
        [
            (doc_id, min(cluster), link_counts[doc_id])
            for doc_id, cluster in clusters.items()
        ]
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_corpus_classes_and_link_counts_match_brute_force(spark, test_data):
    docs = read_rows(test_data / "sf0.01", "documents", "doc_id", "text")
    assert to_multiset(
        similar_documents(spark, str(test_data / "sf0.01"))
    ) == brute_force_classes(docs)


def test_handles_dense_clusters_and_chains_spanning_many_blocks(
    spark, small_groups_are_hot
):
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    long_text = generate_text(3, 200_000)
    texts = [
        apply_random_edits(base_text, rng, rng.randint(1, 3)) for _ in range(60)
    ] + [base_text] * 40
    texts += [
        " ".join(generate_text(2, 300).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two words",
        "two\tWORDS",
        "two words more",
        long_text,
        apply_random_edits(long_text, rng, 50),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert to_multiset(
        JaccardJoin(block_texts=8).classes(make_docs_df(spark, docs))
    ) == brute_force_classes(docs)


def test_counts_near_duplicate_cluster_without_verifying_tiles(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr(JaccardJoin, "_sum_links", staticmethod(fail_if_called))
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 60)} visit ', id % 15000) AS text"
    )
    assert to_multiset(
        JaccardJoin().classes(docs_df).groupBy("class_id", "n_links").count()
    ) == to_multiset([(0, 19_999, 20_000)])


def test_shared_boilerplate_does_not_create_candidate_pairs(spark, monkeypatch):
    original_sum_links = JaccardJoin._sum_links

    def check_and_sum_links(ids, *args):
        if len(set(abs(ids))) > 1:
            raise AssertionError("unrelated texts met in a tile")
        return original_sum_links(ids, *args)

    monkeypatch.setattr(JaccardJoin, "_sum_links", staticmethod(check_and_sum_links))
    docs = [
        (doc_id, f"{generate_text(1, 140)} {generate_text(doc_id, 60)}")
        for doc_id in range(2, 900)
    ]
    docs += [(-doc_id, f"{text} changed") for doc_id, text in docs[:50]]
    linked_df = (
        JaccardJoin(block_texts=1)
        .classes(make_docs_df(spark, docs))
        .where("n_links > 0")
    )
    assert to_multiset(linked_df) == to_multiset(
        [(sign * doc_id, -doc_id, 1) for doc_id in range(2, 52) for sign in (1, -1)]
    )


def test_pairs_use_inclusive_threshold_and_link_exact_duplicates_once(spark):
    words = generate_text(1, 104).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[:83]))]
    pairs_df = JaccardJoin().pairs(
        make_docs_df(spark, [*docs, (4, docs[1][1]), (5, docs[1][1])])
    )
    assert to_multiset(pairs_df) == to_multiset(
        [(2, 1, 0.8), (3, 2, 79 / 80), (4, 2, 1.0), (5, 2, 1.0)]
    )


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "Other"),
        (2, "same"),
        (None, "same"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    assert to_multiset(JaccardJoin().classes(docs_df)) == to_multiset(
        [(1, 1, 1), (2, 1, 1), (None, None, 0), (3, 3, 0), (4, 4, 0)]
    )
    deduplicated_df = JaccardJoin().keep_one_per_class(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df["doc_id", "text"]) == to_multiset(
        [(1, "same"), (None, "same"), (3, None), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_docs_df(spark, [])).collect() == []


def test_chooses_longest_bands_that_meet_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_recall():
    hashes = np.random.default_rng(1).integers(0, 2**64, (5_000, 50), np.uint64)
    banding = Banding(bands=4, rows=5)
    bounds = lengths_to_bounds(np.full(len(hashes), 45))
    left, right = (
        band_hashes(subset.ravel(), bounds, banding)
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_pairwise_jaccard_counts_frequent_and_rare_elements_once():
    rng = random.Random(1)
    sets = [
        rng.choices(range(20), k=15) + rng.choices(range(3_000), k=30)
        for _ in range(150)
    ]
    actual = pairwise_jaccard(
        np.array(sets, np.uint64).ravel(), lengths_to_bounds(np.full(150, 45))
    )
    assert actual.tolist() == [
        [len({*left} & {*right}) / len({*left, *right}) for right in sets]
        for left in sets
    ]
