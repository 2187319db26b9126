"""Tests for language identification, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwharf.llm.language_id import fit_temperature, train_language_model
from logwharf.llm.linear import Ftrl, softmax
from logwharf.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, lang string"
LABELLED_DOCS = [
    (seed, generate_text(seed, 30, language), language)
    for seed, language in enumerate(list(SYLLABLES) * 30)
]


def collect_predictions(spark, model, texts):
    predictions_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [
        (None, generate_text(1, 9), "south"),
        (1, None, "north"),
        (2, "42", "digits"),
        (3, "lo ma", None),
        LABELLED_DOCS[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            make_docs_df(spark, LABELLED_DOCS + edge_case_docs, SCHEMA)
        )
    )


def test_predicts_language_of_held_out_documents(spark, test_data):
    labels = dict(read_rows(test_data / "sf0.01", "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, str(test_data / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct, scores = np.array(
        [
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ]
    ).T
    assert is_correct.mean() >= 0.98
    assert abs(is_correct.mean() - scores.mean()) < 0.03


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    mislabelled_docs = [
        (doc_id, text, "wrong" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    results = []
    for name, rows in (("true", LABELLED_DOCS), ("swapped", mislabelled_docs[::-1])):
        make_docs_df(spark, rows, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(to_multiset(predicted_languages(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    assert (
        collect_predictions(spark, model, [None, "", " \n", "12 + 3", "😀", "́"])
        == [("und", 0.0)] * 6
    )


def test_long_text_is_not_truncated(spark, model):
    texts = [
        generate_text(1, 3, "north") + " 7" * 600_000 + generate_text(2, 500, "east"),
        generate_text(3, 4, "north").upper(),
    ]
    assert [language for language, _ in collect_predictions(spark, model, texts)] == [
        "east",
        "north",
    ]


def test_rejects_unknown_script(spark, model):
    docs_df = make_docs_df(
        spark, enumerate([generate_text(99, 20), "未知的文字不属于任何已学语言", None])
    )
    assert to_multiset(
        docs_df.where(model.accepts("text")).select("doc_id")
    ) == to_multiset([(0,)])


def test_l1_penalty_produces_sparse_model(spark, model):
    sparse_model = train_language_model(
        make_docs_df(spark, LABELLED_DOCS, SCHEMA), max_rows=45, optimizer=Ftrl(l1=0.1)
    )
    assert (
        0 < len(sparse_model.classifier.features) < len(model.classifier.features) / 2
    )
    texts = [generate_text(500, 20, language) for language in SYLLABLES]
    assert [
        language for language, _ in collect_predictions(spark, sparse_model, texts)
    ] == list(SYLLABLES)


def test_ties_resolve_to_first_language(spark):
    zero_weight_model = train_language_model(
        make_docs_df(spark, LABELLED_DOCS[:2], SCHEMA), optimizer=Ftrl(l1=1e9)
    )
    assert collect_predictions(spark, zero_weight_model, ["lo"]) == [("north", 0.5)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3)) * 2
    assert fit_temperature(
        4 * logits, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(4, rel=0.1)


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_df = make_docs_df(spark, [], SCHEMA)
    empty_model = train_language_model(empty_df)
    assert empty_df.select(empty_model.predict("text")).count() == 0
    assert collect_predictions(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert spark.range(1).select(
        empty_model.accepts(F.lit("word")), empty_model.accepts(F.lit("1"))
    ).first() == (True, False)
