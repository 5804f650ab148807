import pytest

from cohortcast.llm import queries


@pytest.fixture(scope="session")
def byte_vocabulary():
    return queries.byte_vocabulary()


@pytest.fixture(scope="session")
def piece_vocabulary():
    return queries.piece_vocabulary()


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every lookup join to use the code path for tables too large to broadcast."""
    monkeypatch.setattr("cohortcast.llm.frames.SMALL_TABLE_ROWS", -1)


@pytest.fixture(scope="session")
def tokenizer_pair():
    return queries.tokenizer_pair()
