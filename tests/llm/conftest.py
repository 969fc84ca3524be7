"""Shared fixtures for the corpus tests."""

import pytest

from hearthline.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
