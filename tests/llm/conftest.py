import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from rows import SCHEMA, invented_documents


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents, the last one twice."""
    rows = invented_documents()
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def texts():
    return {r[0]: r[1] or "" for r in invented_documents()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
