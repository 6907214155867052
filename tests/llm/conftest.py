import random

import pyarrow.parquet as pq
import pytest

from tallyworks.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import create_df


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(scope="session")
def sample_documents(sample_tables):
    """Return the sample corpus rows, keyed by document ID."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_quality(sample_tables):
    """Return the quality label of each labelled sample document, keyed by document ID."""
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    }


@pytest.fixture
def odd_docs(spark):
    return create_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)


@pytest.fixture
def no_docs(spark):
    return create_df(spark, [], EDGE_CASE_SCHEMA)


@pytest.fixture
def as_on_large_data(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
