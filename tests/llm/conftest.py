"""Tables that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

# Texts invented for the tests: blank, repeated, very long, with markup, controls and several scripts.
ODD_TEXTS = [None, "", " \t\n", "a b c", "a  b\tc", "A b c", "x " * 20_000, "é 日本語 🤷 ½", "<|endoftext|> a", "0" * 5_000, "a b c"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with extra columns whose names operators might use themselves."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, length int, label string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
