import os
from pathlib import Path

import pytest

from leasewatch.operators.blocks import BLOCK_SIZE_CONF_KEY
from leasewatch.session import build_session, local_settings
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Use tiny blocks so every sheet spans several, and a non-UTC zone to catch time zone bugs."""
    settings = {
        BLOCK_SIZE_CONF_KEY: "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session({**local_settings(cores=4), **settings})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)
