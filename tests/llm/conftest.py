from __future__ import annotations

import os

import pytest

from gaugeflow.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from gaugeflow.llm.tables import MAX_BROADCAST_BYTES
from gaugeflow.llm.tokens import get_tokenizer_path


def _tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return get_tokenizer_path(name)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return _tokenizer(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    configure(MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
