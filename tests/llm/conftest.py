"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from logwharf.llm import tables
from logwharf.llm.queries import TOKENIZER
from logwharf.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    monkeypatch.setattr(tables, "HOT_GROUP_ROWS", 3)
