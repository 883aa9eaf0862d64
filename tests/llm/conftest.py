"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from marketbars.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the default vocabulary."""
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps a full text to token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
