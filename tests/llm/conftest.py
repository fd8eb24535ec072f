"""Shared fixtures for the text operator tests."""

from collections.abc import Callable
from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from shelfrank.llm.corpus import read
from tests.llm.corpora import make_documents_df, edge_case_documents


@pytest.fixture(scope="session", params=["delivered", "odd", "empty"])
def documents(request, spark, medium_dir):
    if request.param == "delivered":
        return read(spark, medium_dir, "documents")
    return make_documents_df(
        spark, edge_case_documents() if request.param == "odd" else []
    )


@pytest.fixture(scope="session")
def rows(documents) -> list[tuple]:
    """Collect ``documents`` as ``(doc_id, text)`` tuples."""
    return [tuple(row) for row in documents.select("doc_id", "text").collect()]


@pytest.fixture
def watch(monkeypatch) -> Callable[[ModuleType, str], list]:
    """Capture the rows returned by an operator's intermediate step, to check how much data it passes downstream."""

    def capture_output(module: ModuleType, name: str) -> list:
        original = getattr(module, name)
        captured_rows = []

        def wrapper(*args) -> DataFrame:
            result = original(*args)
            captured_rows.extend(result.collect())
            return result

        monkeypatch.setattr(module, name, wrapper)
        return captured_rows

    return capture_output
