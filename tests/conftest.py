import os
from pathlib import Path

import pytest

from farelake.session import build_session
from farelake.sources.published import VersionedOutput
from farelake.sources.store import FareStore
from tests.awkward import make_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory, sample_dir):
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def store(spark, tmp_path):
    return FareStore(spark, tmp_path / "store")


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, tmp_path / "output")
