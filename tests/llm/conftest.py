"""Fixtures for the compiled tokenizer and a ``tokenizers`` reference encoder with the same vocabulary."""

import os

import pytest
import tokenizers

from railweave.llm.bpe import DEFAULT_VOCABULARY, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
