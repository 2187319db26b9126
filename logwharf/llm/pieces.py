"""Pre-tokenization: split a batch of texts into the pieces that a byte-level BPE tokenizer encodes independently.

This is a vectorized implementation of ``vocabulary.PIECE_PATTERN``, so only distinct pieces need to be encoded.
"""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from logwharf.llm.segments import to_binary_array, from_binary_array
from logwharf.llm.texts import CharacterTable, TextBatch

# Per-worker size limit of the piece cache, and the memory overhead per entry.
CACHE_BYTES = 24 << 20
_ENTRY_BYTES = 120

_LETTER, _NUMBER, _MARK, _WHITE = 1, 2, 3, 4
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizedTexts:
    """Piece boundaries for ``texts``, with forced splits at the end of each text and at byte ``split_offsets``.

    All attributes are byte offsets. A prefix splits the same way as the full text, with two exceptions. The last
    character of a whitespace run (``run_starts`` to ``run_stops``) is split off only if more text follows, and
    a two-letter contraction no longer matches if the text is truncated at ``half_contractions``.
    """

    def __init__(self, texts: TextBatch, split_offsets: np.ndarray):
        code_points, text_bounds = texts.code_points()
        char_classes = CharacterTable(_classify_character, np.uint8)[code_points]
        self.characters = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        is_forced_split = np.zeros(len(code_points) + 1, bool)
        is_forced_split[text_bounds] = is_forced_split[
            np.searchsorted(self.characters, split_offsets)
        ] = True

        is_start = is_forced_split.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _WHITE) & is_start[1:-1] & ~is_forced_split[1:-1]
        )
        whitespace_splits = last_whitespace[~is_start[last_whitespace]]
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        contraction_midpoints = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_forced_split[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
            contraction_midpoints += [matches + 2] * (len(suffix) - 1)

        starts = np.flatnonzero(is_start)
        self.bounds = self.characters[starts]
        self.run_starts = self.bounds[np.searchsorted(starts, whitespace_splits) - 1]
        self.run_stops = self.characters[whitespace_splits + 1]
        self.half_contractions = self.characters[np.concatenate(contraction_midpoints)]


class PieceCache:
    """Caches the integers that ``compute_fn`` returns for each piece as C type ``typecode``, up to ``CACHE_BYTES``.

    When full, it evicts the newest quarter: frequent pieces are cached early, so later entries are mostly rare.
    """

    def __init__(self, compute_fn: Callable[[bytes], list[int]], typecode: str):
        self._solve, self._typecode = compute_fn, typecode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def look_up(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for the pieces of ``data``, and the bounds of each piece's result."""
        encoded = to_binary_array(data, bounds).dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._bytes > CACHE_BYTES:
            while self._bytes > 0.75 * CACHE_BYTES:
                self._bytes -= sum(map(len, self._known.popitem())) + _ENTRY_BYTES
        get_cached = self._known.get
        results = pa.array(
            [get_cached(piece) or self._learn(piece) for piece in unique_pieces],
            pa.large_binary(),
        )
        return from_binary_array(results.take(encoded.indices), self._typecode)

    def _learn(self, piece: bytes) -> bytes:
        packed = self._known[piece] = array(
            self._typecode, self._solve(piece)
        ).tobytes()
        self._bytes += len(piece) + len(packed) + _ENTRY_BYTES
        return packed


def _classify_character(character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, whose Unicode tables are the source of truth."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
    return next(
        (
            char_class
            for char_class, probe in probes.items()
            if len(split(probe + character)) == 1
        ),
        _WHITE,
    )
