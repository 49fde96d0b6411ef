import pytest

from formsift.llm import components, joins
from formsift.operators import sizing


@pytest.fixture
def as_on_a_large_corpus(monkeypatch):
    """Simulate a large corpus: disable broadcast and single-task paths, and treat every repeated key as hot."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(components, "ONE_TASK_ROWS", -1)
    monkeypatch.setattr(sizing, "ONE_TASK_ROWS", -1)
