"""Fixtures for the public tokenizers used as reference implementations."""

import pytest
from tokenizers import Tokenizer

from postpulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from postpulse.llm.vocabulary import tokenizer_path


@pytest.fixture(scope="session")
def byte_file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_ids(byte_file):
    return _load_reference_encoder(byte_file)


@pytest.fixture(scope="session")
def word_ids(word_file):
    return _load_reference_encoder(word_file)


def _load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
