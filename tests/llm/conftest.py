"""Shared fixtures for the public tokenizer vocabulary."""

import os

import pytest
from tokenizers import Tokenizer

from nichemap.llm.bpe import Vocabulary, load_vocabulary
from nichemap.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the same vocabulary with the `tokenizers` library, as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
