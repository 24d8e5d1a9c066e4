import pytest

from claimwright.llm import exchange


@pytest.fixture(autouse=True)
def few_partitions(session_settings):
    session_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def deep_exchange(monkeypatch):
    """Force a multi-level fingerprint exchange with small blocks to simulate a large corpus."""
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)
