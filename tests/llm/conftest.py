"""Fixtures for the corpus tests."""

import pytest

from shopledger.llm.corpus import read_table


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the sample document texts, keyed by document id."""
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
