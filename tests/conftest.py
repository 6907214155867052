import os
from pathlib import Path

import pytest

from tallyworks.session import local_session
from tallyworks.sources.tables import SCHEMAS
from tests import awkward_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(4, settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_rows.generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    rows_by_table = {name: [] for name in SCHEMAS} | {
        "schema_registry": awkward_rows.REGISTRY
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **rows_by_table)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    """Return a directory of all input tables, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
