"""Shared fixtures for Spark sessions and test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hygrolake import runtime
from hygrolake.sources.scratch import SCRATCH_DIR_CONF
from tests import fleet
from tests.comparison import Snapshot
from tests.rows import write_tables

# Low thresholds let a few hundred rows exercise the code paths designed for billions.
SMALL_BLOCKS_CONF = {runtime.BLOCK_ROWS_CONF: "16", runtime.COOLDOWN_ROWS_CONF: "100"}
NO_BROADCAST_CONF = {
    runtime.BROADCAST_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimizing compiler.
SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SCRATCH_DIR_CONF, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark: SparkSession) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory that creates Spark sessions with config overrides."""

    def create_session(overrides: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(
    session_with, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Snapshot]:
    """Return snapshots of the sample data, a skewed fleet, that fleet with many duplicates, and empty tables."""
    non_utc_conf = {"spark.sql.session.timeZone": "Australia/Lord_Howe"}

    def write_snapshot(name: str, tables: dict[str, list[tuple]]) -> str:
        return write_tables(tmp_path_factory.mktemp(name), tables)

    return {
        "sample": Snapshot(session_with({}), str(data_root / "sf0.001")),
        "busy": Snapshot(
            session_with(SMALL_BLOCKS_CONF | non_utc_conf),
            write_snapshot("busy", fleet.make_tables()),
        ),
        "copies": Snapshot(
            session_with(SMALL_BLOCKS_CONF | NO_BROADCAST_CONF),
            write_snapshot("copies", fleet.make_tables_with_duplicates()),
        ),
        "empty": Snapshot(session_with({}), write_snapshot("empty", {})),
    }


@pytest.fixture(scope="session")
def background() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    """Yield a thread pool and its submitted futures, keyed by test node ID."""
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, background) -> Callable:
    """Provide a helper that runs a function concurrently for all cases of a test and returns this case's result.

    On small tables, run time is dominated by query planning, which is single-threaded.
    """
    pool, futures = background

    def get_result(func: Callable):
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return get_result
