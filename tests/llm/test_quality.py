"""Tests for the quality classifier, evaluated on labels not used in training. The junk texts are synthetic."""

import numpy as np
import pytest

from logwharf.llm.labellers import ABSTAIN, GOOD
from logwharf.llm.quality import fit_label_model, train_quality_model
from logwharf.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}@@#" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(f"{word.upper()}?!?" for word in words),
    lambda words: " ".join(word for word in words[:5] for _ in range(15)),
]


def collect_scores(spark, model, texts):
    scores_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scores_df.collect())]


def test_predictions_match_corpus_labels(spark, test_data):
    keep_by_doc = {
        row.doc_id: row.keep
        for row in quality_scores(spark, str(test_data / "sf0.01")).collect()
    }
    labels = read_rows(test_data / "sf0.01", "labels", "doc_id", "quality")
    assert len(keep_by_doc) == len(
        read_rows(test_data / "sf0.01", "documents", "doc_id")
    )
    assert (
        np.mean([keep_by_doc[doc_id] for doc_id, quality in labels if quality == 1])
        >= 0.98
    )
    assert (
        np.mean([keep_by_doc[doc_id] for doc_id, quality in labels if quality == 0])
        <= 0.1
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    true_labels = (rng.random((50_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, 1 - true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_scores_unseen_junk_edge_cases_and_long_texts(spark):
    texts = [generate_text(seed, 80) for seed in range(160)]
    texts += [
        TEXT_CORRUPTIONS[seed % 4](generate_text(seed, 80).split())
        for seed in range(40)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])]
    model = train_quality_model(
        with_conflicting_columns(make_docs_df(spark, rows)), max_rows=150
    )
    junk_texts = [
        corrupt(generate_text(900, 60).split()) for corrupt in TEXT_CORRUPTIONS
    ]
    assert (
        max(
            collect_scores(
                spark,
                model,
                [
                    *junk_texts,
                    f"{generate_text(1, 500)} {TEXT_CORRUPTIONS[0](generate_text(2, 150_000).split())}",
                ],
            )
        )
        < 0.5
    )
    assert (
        min(
            collect_scores(
                spark, model, [generate_text(901, 40), generate_text(902, 200_000)]
            )
        )
        > 0.5
    )
    edge_case_scores = collect_scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert edge_case_scores[:4] == [0.0] * 4
    assert (
        edge_case_scores[: len(EDGE_CASE_TEXTS)]
        == edge_case_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert all(0 <= score <= 1 for score in edge_case_scores)
    assert min(model.labeller_accuracies().values()) > 0.5


def test_detects_all_junk_types_when_one_dominates(spark):
    clean_texts = [generate_text(seed, 80) for seed in range(1_000)]
    junk_texts = [corrupt(generate_text(7, 80).split()) for corrupt in TEXT_CORRUPTIONS]
    model = train_quality_model(
        make_docs_df(
            spark, enumerate(clean_texts + junk_texts * 25 + junk_texts[:1] * 550)
        )
    )
    assert (
        max(collect_scores(spark, model, junk_texts))
        < 0.5
        < min(collect_scores(spark, model, clean_texts))
    )


def test_separate_junk_classes_detect_rare_junk_under_class_imbalance():
    repetition_pattern = "111110002"
    pattern_counts = {
        "111111111": 8_500,
        "111112011": 15,
        "111111101": 15,
        "001101111": 5_400,
        "100101010": 350,
        repetition_pattern: 330,
    }
    votes = np.array([list(map(int, pattern)) for pattern in pattern_counts])
    counts = np.array(list(pattern_counts.values()))
    is_good = (
        fit_label_model(votes, counts, junk_kinds=9).posterior(votes)[:, GOOD] > 0.5
    )
    assert (is_good[0], is_good[3:].any()) == (True, False)


def test_accepts_all_documents_in_clean_corpus(spark):
    texts = [generate_text(seed, 3 + seed) for seed in range(150)]
    assert (
        min(
            collect_scores(
                spark, train_quality_model(make_docs_df(spark, enumerate(texts))), texts
            )
        )
        > 0.5
    )


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    model = train_quality_model(make_docs_df(spark, []))
    assert collect_scores(spark, model, []) == []
    assert collect_scores(spark, model, ["some words", None]) == [0.5, 0.0]
