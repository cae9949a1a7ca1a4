"""Run Spark tests that use only shared fixtures concurrently; each mostly waits on small jobs."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

SESSIONS = {"spark", "many_tasks"}
SHARED_FIXTURES = SESSIONS | {"data_root", "tmp_path_factory"}

_pool = ThreadPoolExecutor(4)
_futures: dict[pytest.Item, Future] = {}


def _get_test_params(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item: pytest.Function) -> set[str]:
    return set(inspect.signature(item.obj).parameters).difference(
        _get_test_params(item)
    )


def _can_run_concurrently(item: pytest.Function) -> bool:
    return (
        bool(_get_fixture_names(item) & SESSIONS)
        and _get_fixture_names(item) <= SHARED_FIXTURES
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if not _can_run_concurrently(pyfuncitem):
        return None
    if not _futures:
        get_fixture = pyfuncitem._request.getfixturevalue
        for item in pyfuncitem.session.items:
            if item.path.parent == pyfuncitem.path.parent and _can_run_concurrently(
                item
            ):
                fixtures = {
                    name: get_fixture(name) for name in _get_fixture_names(item)
                }
                _futures[item] = _pool.submit(
                    item.obj, **fixtures, **_get_test_params(item)
                )
    _futures[pyfuncitem].result()
    return True


def pytest_sessionfinish():
    _pool.shutdown(cancel_futures=True)
