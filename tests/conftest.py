from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings

from filmstrata.sources.tables import SCHEMAS
from filmstrata.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import add_input_file, create_local_session, sample_dir

# Each Hypothesis example runs a slow Spark job, so tests use a few large examples.
settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of edge-case input tables, each split across three files."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        for part in range(3):
            add_input_file(input_dir, table, rows[part::3])
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")
