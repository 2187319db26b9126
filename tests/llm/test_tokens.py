"""Tests for token counting and sequence packing, using the tokenizer library as the reference."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwharf.llm import pieces
from logwharf.llm.byte_pairs import BpeTokenizer
from logwharf.llm.packing import assemble_sequences, pack_pieces
from logwharf.llm.queries import TOKENIZER, document_token_counts, packed_pieces
from logwharf.llm.token_counts import (
    PrefixCounter,
    longest_prefix,
    token_counts,
    tokens_in_prefix,
)
from logwharf.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_sliced_texts,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "\x85",
        "'",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'r",
        "l",
        "e",
        "S",
        "t",
    ),
    *("<|endoftext|>", "<|end", "oftext|>"),
    *("the", " inter", "national", "aaaa", "====", ".", "0", "2025", "é", "字", "😀"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)
TEXTS_STRATEGY = st.lists(TEXT_STRATEGY, max_size=4)
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b", generate_text(1, 200_000)]),
    (None, "no id"),
    (50, "two"),
    (50, "two"),
]


@pytest.fixture(scope="module")
def byte_pairs():
    return BpeTokenizer(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def counter(byte_pairs):
    return PrefixCounter(byte_pairs)


@pytest.fixture(scope="module")
def odd_corpus(spark, test_data, tmp_path_factory):
    data_dir, rows = tmp_path_factory.mktemp("corpus"), read_rows(
        test_data / "sf0.001", "documents", "doc_id", "text"
    )
    rows = EDGE_CASE_ROWS + [(100 + doc_id, text) for doc_id, text in rows]
    with_conflicting_columns(make_docs_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir), rows


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=600)
def test_token_ids_match_reference_tokenizer(byte_pairs, encode, texts):
    token_ids, offsets = byte_pairs.encode(make_sliced_texts(texts))
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=600)
def test_prefix_counts_match_reference_tokenizer(counter, encode, texts):
    prefix_counts, offsets = counter.count(make_sliced_texts(texts))
    expected = [
        [len(encode(text[: stop + 1])) for stop in range(len(text))] for text in texts
    ]
    assert [
        prefix_counts[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


def test_full_cache_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 2_000)
    tokenizer = BpeTokenizer(get_tokenizer_path(TOKENIZER))
    for text in (generate_text(seed, 60) for seed in range(5)):
        assert tokenizer.encode(make_sliced_texts([text]))[0].tolist() == encode(text)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BpeTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_counts_document_tokens_without_truncation(spark, encode, odd_corpus):
    data_dir, rows = odd_corpus
    counts = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert to_multiset(
        document_token_counts(spark, data_dir).drop("fit_chars")
    ) == to_multiset([(*row, row[2] > 1024) for row in counts])


@pytest.mark.parametrize("budget", [0, 2])
def test_prefix_tables_support_truncation_and_budget_lookups(spark, encode, budget):
    texts = ["the international understanding", "😀😀", "", None, "a"]
    counts_col = token_counts(
        spark, "text", get_tokenizer_path(TOKENIZER), budget, keep_table=True
    ).alias("counts")
    counts_df = (
        make_docs_df(spark, enumerate(texts))
        .select("doc_id", counts_col)
        .select("doc_id", "counts.*")
    )
    prefix_lengths = [0, 3, 13, 17, 99]
    lookup_cols = [
        longest_prefix("prefix_tokens", budget),
        *(tokens_in_prefix("prefix_tokens", num_chars) for num_chars in prefix_lengths),
    ]
    for doc_id, fit_chars, max_prefix_length, *prefix_counts in counts_df.select(
        "doc_id", "fit_chars", *lookup_cols
    ).collect():
        text = texts[doc_id] or ""
        assert (
            fit_chars
            == max_prefix_length
            == max(
                stop
                for stop in range(len(text) + 1)
                if len(encode(text[:stop])) <= budget
            )
        )
        assert prefix_counts == [
            len(encode(text[:num_chars])) for num_chars in prefix_lengths
        ]


def test_packing_fills_all_but_last_sequence_and_covers_each_token_once(
    spark, encode, odd_corpus
):
    data_dir, rows = odd_corpus
    tokens_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in rows}
    sorted_pieces = sorted(
        packed_pieces(spark, data_dir).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    positions = accumulate((piece.length for piece in sorted_pieces[:-1]), initial=0)
    assert [(piece.sequence_id, piece.offset) for piece in sorted_pieces] == [
        divmod(position, 2048) for position in positions
    ]
    covered_indices = defaultdict(list)
    for piece in sorted_pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        covered_indices[piece.doc_id] += range(piece.start, piece.start + piece.length)
    assert covered_indices == {
        doc_id: list(range(len(tokens))) * (2 if doc_id == 50 else 1)
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [generate_text(seed, seed) for seed in range(12)]
    pieces_df = pack_pieces(
        make_docs_df(spark, enumerate(texts)),
        get_tokenizer_path(TOKENIZER),
        16,
        end_id=50256,
    )
    restored, padding = defaultdict(list), []
    for _, packed_ids, boundaries in sorted(
        assemble_sequences(pieces_df, 16, pad_id=70_000).collect()
    ):
        assert len(unpack_token_ids(packed_ids)) == 16
        for offset, length, doc_id, start in boundaries:
            assert start == len(restored[doc_id])
            restored[doc_id] += unpack_token_ids(packed_ids)[offset : offset + length]
        padding += unpack_token_ids(packed_ids)[offset + length :]
    assert restored == {
        doc_id: [*encode(text), 50256] for doc_id, text in enumerate(texts)
    }
    assert padding == [70_000] * (-sum(map(len, restored.values())) % 16)


def test_empty_input_returns_no_counts_or_pieces(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        document_token_counts(spark, str(tmp_path)).collect()
        == packed_pieces(spark, str(tmp_path)).collect()
        == []
    )
