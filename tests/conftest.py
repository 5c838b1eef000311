"""Spark session and input data fixtures shared by all tests.

A Spark job on a few rows spends most of its time in query planning and leaves the other cores idle.
Tests marked ``concurrent`` therefore run in background threads and are reported after the others. They
can use parameters, ``tmp_path`` and session-scoped fixtures, including through indirect parametrization.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reelfit.session import BROADCAST_CONF_KEY, build_session
from tests import samples

pytest.register_assert_rewrite("tests.compare")

OUTCOME_KEY = pytest.StashKey[Future]()


def is_concurrent(item) -> bool:
    return item.get_closest_marker("concurrent") is not None


def pytest_collection_modifyitems(items):
    items.sort(key=is_concurrent)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, tmp_path_factory):
    def resolve_argument(item, name):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in ("data_dir", "session"):
            return request.getfixturevalue(parameters[name])
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    for item in filter(is_concurrent, request.session.items):
        arguments = [
            resolve_argument(item, name)
            for name in inspect.signature(item.function).parameters
        ]
        item.stash[OUTCOME_KEY] = pool.submit(item.function, *arguments)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request) -> str:
    """The data directory fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session(request) -> SparkSession:
    """The Spark session fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """A session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_CONF_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(samples.ARROW_SCHEMAS, ())
    )
