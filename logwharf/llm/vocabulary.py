"""Load vocabulary files for public tokenizers. Files are read on the driver and then broadcast."""

import base64
import os
from pathlib import Path

import tiktoken

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, by default the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def read_ranks(path: Path | str) -> tiktoken.Encoding:
    """Load an encoding from a tiktoken rank file, without special tokens."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
