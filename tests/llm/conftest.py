"""Frames of small documents for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents frame from (doc_id, text) or longer rows."""
    def build(rows):
        full = [(*row, *[None] * (5 - len(row)))[:5] for row in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
