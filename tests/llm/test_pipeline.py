"""Per-stage and end-to-end tests for the corpus pipeline. The password is a dummy test value."""

import numpy as np
import pytest

import corpus_pipeline
from logwharf.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(900, 15)
CLEAN_DOCS = [
    (seed, generate_text(seed, 80, language), language)
    for seed, language in enumerate(list(SYLLABLES) * 12)
]
CLEAN_DOCS += [
    (40, generate_text(40, 80), None),
    (None, generate_text(41, 80), "south"),
    (42, generate_text(42, 200_000), "south"),
]
DOC_WITH_SECRET = (
    50,
    f"{generate_text(50, 40)} password=hunter22 {generate_text(51, 40)}",
    "south",
)
UNKNOWN_LANGUAGE_DOCS = [
    (60, None, "south"),
    (61, "", None),
    (62, "1 2 3", "north"),
    (63, "未知的文字不属于任何已学语言", None),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (70, CLEAN_DOCS[1][1], "south"),
    (71, CLEAN_DOCS[2][1] + " ко", "east"),
]
CONTAMINATED_DOCS = [(80, f"{generate_text(80, 60)} {BENCHMARK_TEXT}", "south")]


def make_pipeline_input_df(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in rows
    ]
    return make_docs_df(spark, full_rows, DOCUMENT_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    make_docs_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder, encode):
    docs_df = with_conflicting_columns(
        make_pipeline_input_df(
            spark,
            [
                *CLEAN_DOCS,
                DOC_WITH_SECRET,
                *UNKNOWN_LANGUAGE_DOCS,
                *DUPLICATE_DOCS,
                *CONTAMINATED_DOCS,
            ],
        )
    )
    input_dtypes = docs_df.dtypes
    redacted_doc = (
        50,
        DOC_WITH_SECRET[1].replace("password=hunter22", "[SECRET]"),
        "south",
    )
    extra_docs_by_stage = [
        [DOC_WITH_SECRET, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        [DOC_WITH_SECRET, *CONTAMINATED_DOCS],
        [DOC_WITH_SECRET],
        [redacted_doc],
    ]
    for (name, stage), extra_docs in zip(corpus_pipeline.STAGES, extra_docs_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df) == to_multiset(
            with_conflicting_columns(
                make_pipeline_input_df(spark, CLEAN_DOCS + extra_docs)
            )
        ), name

    token_ids_by_doc = {}
    for segment in (
        corpus_pipeline.pack_sequences(spark, docs_df, folder)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        doc_id: [*encode(text), 1] for doc_id, text, _ in [*CLEAN_DOCS, redacted_doc]
    }


@pytest.mark.parametrize(
    "kept, dropped",
    [
        (CLEAN_DOCS[:30], UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        ([], []),
    ],
)
def test_run_packs_only_clean_documents(spark, folder, kept, dropped):
    make_pipeline_input_df(spark, kept + dropped).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert {
        segment.doc_id for segment in corpus_pipeline.run(spark, folder).collect()
    } == {row[0] for row in kept}
