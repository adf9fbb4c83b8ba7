import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftline.operators.timeline import MIN_SLICE_ROWS_KEY
from driftline.session import build_session
from driftline.streaming.job import StreamJob
from tests.awkward_feeds import write_edge_case_feeds
from tests.feeds import InputFolders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny plans, all too short-lived to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("driftline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a minimal hot-key threshold, tiny Arrow batches and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(
        "spark" if request.param == "whole keys" else "slicing_spark"
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def inboxes_for(
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[[StreamJob], InputFolders]:
    """Return a factory that creates new, empty input directories for a job."""
    return lambda job: InputFolders(job.inputs, tmp_path_factory.mktemp("inputs"))
