import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.helpers import collect_multiset
from usage_ledger.session import build_session, get_local_settings
from usage_ledger.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "usage-ledger-tests",
        {
            **get_local_settings(8),
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Results must not depend on the time zone, so use one far from UTC with a DST change in the billing period.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, most_rows=0)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Return a function that runs a predefined query on the given input rows and collects the result as a multiset."""
    return lambda query, **tables: collect_multiset(
        query(spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables))
    )
