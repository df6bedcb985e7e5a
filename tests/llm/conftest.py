"""Small corpora. All their texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# The operators' internal column names, plus dotted, duplicate and case-colliding names.
CONFLICTING_COLUMN_NAMES = (
    "salt block copies kept keep_id fingerprint component_id score label words start length ids "
    "n_words place node band statistics _carried3 a.b count count TEXT"
).split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a DataFrame factory that takes (id, text) pairs, or texts whose id is their index."""

    def create_docs(rows):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return frame(pairs, DOCUMENTS_SCHEMA)

    return create_docs


@pytest.fixture(scope="session")
def cluttered(documents):
    """Return a factory like ``documents`` that also adds columns with conflicting names."""

    def create_docs(rows):
        return documents(rows).select(
            "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return create_docs


@pytest.fixture(scope="session")
def corpus(samples):
    return str(samples / "sf0.01")
