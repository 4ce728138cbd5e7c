from __future__ import annotations

import pytest

from tapehouse.llm.corpus import prepare_session


@pytest.fixture(scope="session")
def spark(spark):
    prepare_session(spark)
    return spark


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Lower the hot-key threshold so that a small corpus triggers key salting."""
    monkeypatch.setattr("tapehouse.operators.joins.ROWS_PER_LANE", 3)
