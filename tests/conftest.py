import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from lootlake.session import build_session
from lootlake.storage import Store
from tests.messy import land_messy_tables
from tests.support import LandingBuilder

_pool = ThreadPoolExecutor(6)
_futures: dict[pytest.Item, Future] = {}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a `side_by_side` test concurrently; each mostly waits on small jobs."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if pyfuncitem not in _futures:
        test_fn = pyfuncitem.obj
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        for item in pyfuncitem.session.items:
            if item.obj is test_fn:
                _futures[item] = _pool.submit(
                    test_fn, **(kwargs | item.callspec.params)
                )
    _futures[pyfuncitem].result()
    return True


def pytest_sessionfinish():
    _pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler (C2).
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A time zone with DST exposes jobs that use the session-local date instead of the UTC date.
        "spark.sql.session.timeZone": "Europe/Bucharest",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session without AQE partition coalescing, which can hide cross-partition bugs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> LandingBuilder:
    builder = LandingBuilder(spark, tmp_path_factory.mktemp("messy"))
    land_messy_tables(builder, seed=1)
    return builder


@pytest.fixture
def landing(spark, tmp_path) -> LandingBuilder:
    return LandingBuilder(spark, tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
