import pytest

from gridstar.session import build_session
from gridstar.warehouse.tables import Warehouse
from tests.awkward import generate_edge_case_inputs
from tests.support import data_folder, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST transitions at midnight, to expose any time zone dependence.

    Python workers cannot import from the working directory, as on a cluster without this package installed.
    """
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample():
    """Return the folder of the smallest realistic dataset."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the folder of a small dataset with duplicates, nulls and malformed values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)
