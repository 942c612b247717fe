"""Fixtures for the text operator tests."""

import os

import pytest

from matchlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from matchlake.llm.tokens import resolve_tokenizer_path


@pytest.fixture
def tokenizers() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "set TOKENIZER_DIR to the folder of vocabulary files"
    )


@pytest.fixture
def byte_tokenizer(tokenizers: str) -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)


@pytest.fixture
def word_tokenizer(tokenizers: str) -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)


@pytest.fixture
def several_shuffles(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the fan-out to force the multi-stage shuffle used for very large corpora."""
    monkeypatch.setattr("matchlake.llm.parcels.FAN_OUT", 3)
