"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from coppice.llm.tokenizing import default_tokenizer
from tests.llm.helpers import EDGE_CASE_ROWS, make_docs_df, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_docs_df(spark, [])


@pytest.fixture(scope="session")
def tokenize():
    """Reference tokenizer that calls the `tokenizers` library directly and appends the end token (id 1)."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
