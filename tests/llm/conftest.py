import pytest

from tillroll.llm import copies, tally


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block size, bucket size and fan-out so that even a small corpus is split into many partitions."""
    monkeypatch.setattr(copies, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(tally, "BUCKET_KEYS", 500)
    monkeypatch.setattr(tally, "FAN_OUT", 16)
