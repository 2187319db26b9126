"""Secret scanning based on known credential patterns and tokenizer compression ratio.

A tokenizer trained on text needs few tokens for words and names, but nearly one per character for random
strings. A low characters-per-token ratio therefore detects keys that match no known pattern.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.texts import Columns, WorkerCachedBroadcast, TextBatch, apply_text_udf
from logwharf.llm.vocabulary import read_ranks


class SecretPattern(NamedTuple):
    """Matches the prefix regex ``lead`` followed by at least ``min_run`` characters from ``alphabet``."""

    lead: str
    alphabet: str
    min_run: int


# Values assigned to credential keywords, AWS access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    "access": SecretPattern("AKIA", "[A-Z0-9]", 16),
    "hex": SecretPattern("", "[0-9a-f]", 24),
}
RANDOM = "random"
PLACEHOLDER = "[SECRET]"

# The standard and URL-safe Base64 alphabets, which cover most keys.
_KEY_ALPHABET = "[A-Za-z0-9+/_-]"
# Known false positives: strings that tokenize poorly but are not secrets.
_ALLOWLIST_PATTERNS = {
    "hexadecimal digest": r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "integrity digest": r"(?i:md5|sha\d{1,3})-.*",
    "UUID": r"(?:[A-Za-z]*[/_-])*(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?:[/_-][A-Za-z]*)*",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "timestamp": r"\d{4}-?\d\d-?\d\dT[\d-]+Z?",
    "words and numbers": r"(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)\d*+(?:[+/_-]++|$))++",
}
# A preceding label that marks a candidate as a digest, and how many characters to look back for it.
_DIGEST_LABEL = (
    r"(?i:\b(?:md5|sha-?\d{1,3}|blake\w{1,3}|h1|checksum|digest|etag|commit))\W{1,4}$"
)
_LABEL_LOOKBEHIND_CHARS = 16

_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, redacted string"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts known credential patterns and random strings.

    A string is considered random if it has at least ``min_length`` characters and averages fewer than
    ``max_chars_per_token`` when tokenized with ``rank_file``.
    """

    rank_file: Path | str
    min_length: int = 16
    max_chars_per_token: float = 1.9

    def scan(self, spark: SparkSession, text: Column | str) -> Column:
        """Scan the full ``text`` and return a struct of the detected ``spans`` and the ``redacted`` text.

        Spans are end-exclusive code point offsets, sorted by start and then by ``KNOWN_PATTERNS`` order. Spans of
        different kinds may overlap. ``redacted`` is null if there are no findings, including for null or empty text.
        """
        encoding = WorkerCachedBroadcast(spark, read_ranks(self.rank_file))
        patterns = [
            *KNOWN_PATTERNS.values(),
            SecretPattern("", _KEY_ALPHABET, self.min_length),
        ]
        prefilter_regex = "|".join(
            f"{pattern.lead}{pattern.alphabet}{{{pattern.min_run}}}"
            for pattern in patterns
        )

        def scan_batch(texts: TextBatch) -> Columns:
            spans = [[]] * len(texts)
            redacted = [None] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts.strings, prefilter_regex)
            ).to_pylist():
                content = texts.strings[row].as_py()
                if findings := self._find(content, encoding.get()):
                    spans[row], redacted[row] = findings, _redact(content, findings)
            return spans, redacted

        return apply_text_udf(scan_batch, _RESULT_SCHEMA, text)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each finding with ``PLACEHOLDER``, and update ``n_chars`` on redacted rows if the column exists.

        Rows are scanned independently and never dropped. Rows without findings and all other columns are unchanged.
        """
        redacted = self.scan(docs.sparkSession, "text")["redacted"]
        updates = {"text": F.coalesce(redacted, "text")}
        if "n_chars" in docs.columns:
            updates["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
        return docs.withColumns(updates)

    def _find(self, text: str, encoding: tiktoken.Encoding) -> list[Span]:
        known_spans = list(_match_known_patterns(text))
        covered = np.zeros(len(text), bool)
        for span in known_spans:
            covered[span.start : span.end] = True
        random_spans = [
            span
            for span in self._random_strings(text, encoding)
            if not covered[span.start : span.end].all()
        ]
        return sorted(known_spans + random_spans, key=lambda span: span.start)

    def _random_strings(self, text: str, encoding: tiktoken.Encoding) -> Iterator[Span]:
        allowlist = re.compile("|".join(_ALLOWLIST_PATTERNS.values()), re.ASCII)
        label = re.compile(_DIGEST_LABEL, re.ASCII)
        for match in re.finditer(
            f"({_KEY_ALPHABET}{{{self.min_length},}})={{0,2}}", text
        ):
            candidate, start = match[1], match.start()
            if allowlist.fullmatch(candidate) or label.search(
                text, max(0, start - _LABEL_LOOKBEHIND_CHARS), start
            ):
                continue
            if len(candidate) < self.max_chars_per_token * len(
                encoding.encode_ordinary(candidate)
            ):
                yield Span(RANDOM, *match.span())


def _match_known_patterns(text: str) -> Iterator[Span]:
    for kind, (prefix, alphabet, min_run) in KNOWN_PATTERNS.items():
        # A run shorter than min_run still consumes its characters, which only matters for patterns with a prefix.
        for match in re.finditer(
            f"{prefix}({alphabet}{{{1 if prefix else min_run},}})", text, re.ASCII
        ):
            if len(match[1]) >= min_run:
                yield Span(kind, *match.span())


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
