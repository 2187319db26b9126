"""Heuristic labelling functions for text quality, and features for a scorer trained on their combined votes."""

from typing import NamedTuple

import numpy as np

from logwharf.llm.linear import SparseRows, count_features
from logwharf.llm.segments import segment_ids, reduce_segments
from logwharf.llm.texts import TextBatch
from logwharf.llm.words import Words, ngram_hashes, ngram_starts, mix64

BAD, GOOD, ABSTAIN = 0, 1, 2


class LabellingFunction(NamedTuple):
    """Votes good if its metric is at most ``good_up_to``, bad if at least ``bad_from``, and abstains otherwise."""

    good_up_to: float
    bad_from: float


# Each metric is a fraction of a text's characters or words. The metrics overlap intentionally, because
# agreement between labelling functions is used to estimate their accuracy.
LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(0.01, 0.05),
    "non_letters": LabellingFunction(0.08, 0.2),
    "capitals": LabellingFunction(0.1, 0.3),
    "words_without_letters": LabellingFunction(0.05, 0.2),
    "words_ending_in_marks": LabellingFunction(0.05, 0.2),
    "doubled_words": LabellingFunction(0.05, 0.2),
    "repeated_phrases": LabellingFunction(0.1, 0.4),
    "commonest_word": LabellingFunction(0.12, 0.25),
    "missing_vocabulary": LabellingFunction(0.0, 0.3),
}

# Smoothing terms added to the denominators so that a single symbol does not get a short text labelled bad.
_EXTRA_WORDS, _EXTRA_BYTES = 5, 25
_PHRASE_WORDS = 3
# By Heaps' law, prose of n words is expected to have more than n ** exponent distinct words.
_VOCABULARY_EXPONENT = 0.8

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)


def _classify_byte(byte: bytes) -> int:
    checks = [
        byte.isspace(),
        byte.islower() or not byte.isascii(),
        byte.isupper(),
        byte.isdigit(),
    ]
    return [*checks, byte in b""".,;:!?'"()-""", True].index(True)


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


class TextFeatures:
    """Computes labelling votes and scorer features for a text batch. Non-ASCII bytes count as lowercase letters."""

    def __init__(self, texts: TextBatch):
        self._texts, self._words = texts, Words(texts)
        self.has_words = self._words.counts > 0
        self._text_of = segment_ids(self._words.bounds, np.uint64)
        self._kinds = np.frombuffer(
            texts.data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        first_offsets = self._words.first_bytes
        last_offsets = self._words.stop_bytes - 1
        self._first, self._last = self._kinds[first_offsets], self._kinds[last_offsets]
        self._last_but_one = self._kinds[np.maximum(first_offsets, last_offsets - 1)]
        salted_hashes = self._words.hashes + self._text_of
        self._doubled = np.zeros(len(salted_hashes), bool)
        self._doubled[1:] = salted_hashes[1:] == salted_hashes[:-1]
        self._repeated = np.zeros(len(salted_hashes), bool)
        phrase_starts = ngram_starts(self._words.bounds, _PHRASE_WORDS)
        self._repeated[
            phrase_starts[
                _find_duplicate_positions(
                    ngram_hashes(salted_hashes, _PHRASE_WORDS)[phrase_starts]
                )
            ]
        ] = True

    def votes(self) -> np.ndarray:
        """Return the label matrix (texts by labelling functions). All functions abstain on texts with no words."""
        metrics = self._measures()
        votes = [
            np.select(
                [metrics[name] <= good_threshold, metrics[name] >= bad_threshold],
                [GOOD, BAD],
                ABSTAIN,
            )
            for name, (good_threshold, bad_threshold) in LABELLING_FUNCTIONS.items()
        ]
        return np.where(self.has_words, votes, ABSTAIN).T

    def features(self) -> SparseRows:
        """Return hashed features for words, word shapes and shape bigrams. Shapes include repetition flags."""
        shape_attributes = [
            self._first,
            self._last_but_one,
            self._last,
            self._doubled,
            self._repeated,
        ]
        shapes = mix64(
            np.ravel_multi_index(
                shape_attributes, [_SYMBOL + 1] * len(shape_attributes)
            ).view(np.uint64)
        )
        bigram_starts = ngram_starts(self._words.bounds, 2)
        occurrences = [
            (self._text_of, self._words.hashes),
            (self._text_of, shapes),
            (self._text_of[bigram_starts], ngram_hashes(shapes, 2)[bigram_starts]),
        ]
        counts = count_features(len(self._texts), occurrences)
        return counts.unit_length(np.sqrt(counts.values))

    def _measures(self) -> dict[str, np.ndarray]:
        words, byte_classes = self._words, self._kinds
        n_word_bytes = reduce_segments(
            np.add, words.stop_bytes - words.first_bytes, words.bounds
        )
        term_counts = count_features(len(self._texts), [(self._text_of, words.hashes)])
        expected_vocab_size = np.maximum(words.counts, 1) ** _VOCABULARY_EXPONENT

        def byte_fraction(mask: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(mask), self._texts.bounds)
            ) / (n_word_bytes + _EXTRA_BYTES)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds)) / (
                words.counts + _EXTRA_WORDS
            )

        return {
            "symbols": byte_fraction(byte_classes == _SYMBOL),
            "non_letters": byte_fraction(byte_classes > _UPPER),
            "capitals": byte_fraction(byte_classes == _UPPER),
            "words_without_letters": word_fraction(
                (self._first > _UPPER) & (self._last_but_one > _UPPER)
            ),
            "words_ending_in_marks": word_fraction(
                (self._last_but_one > _DIGIT) & (self._last > _DIGIT)
            ),
            "doubled_words": word_fraction(self._doubled),
            "repeated_phrases": word_fraction(self._repeated),
            "commonest_word": reduce_segments(
                np.maximum, term_counts.values, term_counts.bounds
            )
            / (words.counts + _EXTRA_WORDS),
            "missing_vocabulary": 1 - np.diff(term_counts.bounds) / expected_vocab_size,
        }


def _find_duplicate_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of duplicate hashes, excluding first occurrences.

    Each index is packed into the low bits of its hash, so a single sort is enough.
    """
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    return (
        keys[1:][keys[1:] >> index_bits == keys[:-1] >> index_bits]
        & (1 << index_bits) - 1
    )
