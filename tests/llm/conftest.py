"""Small corpus fixtures for the corpus operator tests. All text is synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.data import DataFolder


@pytest.fixture(scope="session")
def tables() -> DataFolder:
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(params=["odd", "empty"])
def rows(request) -> list[tuple]:
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    return documents(spark, rows)
