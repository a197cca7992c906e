import os
from pathlib import Path

import pytest

from candlemill.session import build_session, local_settings
from candlemill.sources.tables import Warehouse
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **local_settings(),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual timezone and tiny Arrow batches to verify that results depend on neither.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    session = build_session("candlemill-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_market.write(
        tmp_path_factory.mktemp("odd"), odd_market.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)
