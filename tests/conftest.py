import os
from pathlib import Path

import pytest

from stopclock.session import build_session
from stopclock.sources.warehouse import Warehouse
from tests.builders import append_raw_file
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use all cores and retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Disable the optimizing JIT compiler: its overhead outweighs the gain for hundreds of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Neither UTC nor the timetable's zone, and has its own DST transitions: results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables(seed=1).items():
        append_raw_file(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request, data_root, odd_folder) -> str:
    """Return a folder of raw tables: either the realistic sample or the small edge-case dataset."""
    return odd_folder if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
