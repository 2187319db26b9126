"""Load a byte-level BPE tokenizer from a file and apply it to text batches."""

import codecs
import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from logwharf.llm.pieces import PieceCache, PreTokenizedTexts
from logwharf.llm.segments import concat_ranges
from logwharf.llm.texts import TextBatch

# Byte-level vocabularies map printable bytes to their Latin-1 characters and other bytes to code points from 256 up.
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - _PRINTABLE_BYTES)
_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)


def to_byte_level_string(piece: bytes) -> str:
    """Convert ``piece`` to its vocabulary representation, with one character per byte."""
    return codecs.charmap_decode(piece, "strict", _ALPHABET)[0]


class BpeTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file. As in that library, special tokens are never split."""

    def __init__(self, path: Path | str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    def specials(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop byte offsets of the special tokens in ``texts``."""
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = texts.data.tobytes()
        spans = [
            match.span()
            for bounds in pairwise(texts.bounds.tolist())
            for match in pattern.finditer(data, *bounds)
        ]
        starts, stops = np.array(spans, np.int64).reshape(-1, 2).T
        return starts, stops

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts`` and each text's offsets into it."""
        starts, stops = self.specials(texts)
        bounds = PreTokenizedTexts(texts, np.append(starts, stops)).bounds
        bounds = np.delete(
            bounds,
            concat_ranges(
                np.searchsorted(bounds, starts) + 1, np.searchsorted(bounds, stops)
            ),
        )
        token_ids, token_bounds = self._ids.look_up(texts.data, bounds)
        return token_ids, token_bounds[np.searchsorted(bounds, texts.bounds)]

    @cached_property
    def _ids(self) -> PieceCache:
        tokenize = Tokenizer.from_str(self.definition).model.tokenize
        special_ids = self._special_ids

        def encode_piece(piece: bytes) -> list[int]:
            return (
                [special_ids[piece]]
                if piece in special_ids
                else [token.id for token in tokenize(to_byte_level_string(piece))]
            )

        return PieceCache(encode_piece, "I")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)
