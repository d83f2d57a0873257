from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.llm import recipe
from tallyhouse.llm.bpe import BytePairCodec


@pytest.fixture
def allowed_operators() -> tuple[str, ...]:
    """Allow text operators to use vectorized Arrow UDFs, but not row-at-a-time Python UDFs."""
    return "ArrowEvalPython", "MapInArrow"


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabularies", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec(tokenizer_dir) -> BytePairCodec:
    return BytePairCodec.from_json(tokenizer_dir / recipe.BYTE_PAIR_MERGES)


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")
