import os
from pathlib import Path

import pytest

from tests import odd_export
from tests.rows import write_export
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Test jobs are too short to benefit from the JVM's slower, optimizing C2 compiler.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        "-Duser.timezone=UTC",
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    ]
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.driver.memory": "4g",
        # Use a zone with a DST change on 2025-03-09 to expose any session time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate production-scale lookup tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with both broadcast and shuffle join strategies."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), odd_export.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})
