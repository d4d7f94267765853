import os
from collections.abc import Iterator
from pathlib import Path

import awkward
import pytest
from pyspark.sql import SparkSession

from cabtrace.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = build_session(
        "cabtrace-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset with 10,000 historical trips."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with nulls, ties, duplicates and invalid values, and return its path."""
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))
