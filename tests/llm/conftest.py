import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a 1,000-document corpus with duplicates, low-quality text and benchmark passages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
