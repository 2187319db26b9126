"""Tests for secret scanning. All keys and passwords are synthetic."""

import base64
import hashlib
import random
import re
import uuid

import pytest

from logwharf.llm.queries import TOKEN_RANKS, secret_findings
from logwharf.llm.secret_scan import SecretScanner
from logwharf.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "toKen",
        "api_key",
        "apikey",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "abc",
    ),
    *("token=", "AKIA", "MADEUP00", "0123456789ab", "0123456789abcdef"),
]


def brute_force_scan(doc_id, text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(get_tokenizer_path(TOKEN_RANKS))


def collect_secret_spans(spark, scanner, texts):
    spans_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", scanner.scan(spark, "text")["spans"]
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(spans_df.collect())]


def test_findings_for_known_patterns_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(2_000)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000) + " secret=hunter22"]
        ),
        (None, texts[0]),
        (0, texts[0]),
    ]
    with_conflicting_columns(make_docs_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = [
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            ),
        )
        for row in secret_findings(spark, str(tmp_path)).collect()
    ]
    assert to_multiset(findings) == to_multiset(
        [brute_force_scan(*row) for row in rows]
    )
    assert all(any(row[count_index] for row in findings) for count_index in (1, 2, 3))


def test_detects_random_keys_without_known_pattern(spark, scanner):
    rng = random.Random(2)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(15, 40))).decode()
        for _ in range(500)
    ]
    spans_per_doc = collect_secret_spans(
        spark, scanner, [f"é {key} end" for key in keys]
    )
    assert (
        sum(
            spans == [("random", 2, 2 + len(key))]
            for key, spans in zip(keys, spans_per_doc)
        )
        >= 490
    )


def test_ignores_digests_and_identifiers(spark, scanner):
    digest = hashlib.sha256(b"made up").digest()
    non_secrets = [
        digest.hex().upper(),
        f"sha256-{base64.b64encode(digest).decode()}",
        f"Checksum: {base64.b64encode(digest).decode()}",
        f"/orders/{uuid.UUID(bytes=digest[:16])}/items",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "20250303T081500Z",
        "getElementsByClassName MAX_XFER_BUF_SZ2 /usr/lib64/libxkb 4111111111111111 Donaudampfschifffahrt",
    ]
    assert collect_secret_spans(spark, scanner, non_secrets) == [[]] * len(non_secrets)


def test_clean_corpus_documents_have_no_spans(spark, test_data):
    docs = read_rows(test_data / "sf0.01", "documents", "doc_id", "text")
    clean_ids = {
        doc_id for doc_id, text in docs if not brute_force_scan(doc_id, text)[-1]
    }
    assert {
        row.doc_id
        for row in secret_findings(spark, str(test_data / "sf0.01")).collect()
        if not row.spans
    } == clean_ids


def test_redaction_merges_overlaps_preserves_clean_rows_and_scans_once(spark, scanner):
    rows = [
        (1, f"é token={'ab12' * 8} and Zx9Qw3Lk8Vb2Nm7Rt5Yp.", 66),
        (None, None, None),
        (2, "", 0),
        (2, "fine", 99),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    redacted_df = scanner.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert get_physical_plan(redacted_df).count("ArrowEvalPython") == 1
    assert to_multiset(redacted_df["doc_id", "text", "n_chars"]) == to_multiset(
        [(1, "é [SECRET] and [SECRET].", 24), *rows[1:]]
    )
    assert scanner.redact(make_docs_df(spark, [])).collect() == []
