"""Shared fixtures, and parallel execution for test modules marked ``concurrent``.

Tests on small graphs mostly wait on a series of tiny Spark jobs, so several can share the cores.
Tests in a concurrent module may use only parametrized arguments and the sandbox's fixtures.
Pass ``--threads 1`` to run all tests sequentially.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.sandbox import Sandbox

pytest.register_assert_rewrite("tests.graphs", "tests.tables")

BACKGROUND_RUN = pytest.StashKey()
QUICK_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tmp_path_factory.mktemp("checkpoints").as_uri())
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce the overhead of running thousands of tiny jobs across many sessions.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", QUICK_JVM)
        # Use a time zone far from UTC to catch unintended day or month shifts.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def limits():
    return "roomy"


@pytest.fixture
def sandbox(shared_session, tmp_path, limits):
    return Sandbox(shared_session, tmp_path, limits)


@pytest.fixture
def spark(sandbox):
    return sandbox.spark


@pytest.fixture
def configure(sandbox):
    return sandbox.configure


@pytest.fixture
def edge_table(sandbox):
    return sandbox.edge_table


@pytest.fixture
def data_folder(sandbox):
    return sandbox.data_folder


@pytest.fixture
def data_root(sandbox):
    return sandbox.data_root


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "concurrent: the tests of this module run side by side"
    )


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=6, help="concurrent tests to run at a time"
    )


@pytest.fixture(scope="module", autouse=True)
def background_runs(request, shared_session, tmp_path_factory):
    def run_test(item, tmp_dir):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        test_sandbox = Sandbox(shared_session, tmp_dir, params.get("limits", "roomy"))
        arg_names = inspect.signature(item.function).parameters
        item.function(
            *(
                params[name] if name in params else getattr(test_sandbox, name)
                for name in arg_names
            )
        )

    num_threads = request.config.getoption("threads")
    pool = ThreadPoolExecutor(num_threads)
    if num_threads > 1 and request.node.get_closest_marker("concurrent"):
        for item in request.session.items:
            if item.module is request.module:
                item.stash[BACKGROUND_RUN] = pool.submit(
                    run_test, item, tmp_path_factory.mktemp("run")
                )
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if BACKGROUND_RUN not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[BACKGROUND_RUN].result()
    return True
