"""Fixtures that make small corpora exercise the code paths for large datasets."""

import pytest

from pitwall.operators import joins


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Lower the broadcast threshold so that no intermediate result qualifies for broadcasting."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
