"""Shared fixtures for the Spark session, sample extracts and warehouse."""

import os

import pytest

from gaugewell.plans.warehouse import Warehouse
from gaugewell.session import get_local_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_local_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            # Results must not depend on the session time zone. This zone has a half-hour offset
            # and switches to daylight saving time partway through the sample data.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
