"""Run tests marked ``side_by_side`` in a thread pool, since one small job leaves most cores idle.

They run after all other tests, so monkeypatching and output capture cannot affect them. In
addition to their parametrized arguments, they may use ``tmp_path`` and the ``conftest`` fixtures.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MARKER_NAME = "side_by_side"
THREADS = 6


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", f"{MARKER_NAME}: runs in a thread, beside others so marked"
    )


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_is_marked)
    for item in filter(_is_marked, items):
        item.fixturenames.append("started_tests")


@pytest.fixture(scope="session")
def started_tests(request, tmp_path_factory) -> Iterator[dict[pytest.Item, Future]]:
    def resolve_argument(item: pytest.Function, name: str) -> object:
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        return request.getfixturevalue(name)

    def submit_test(item: pytest.Function) -> Future:
        param_names = inspect.signature(item.function).parameters
        return pool.submit(
            item.function, *[resolve_argument(item, name) for name in param_names]
        )

    pool = ThreadPoolExecutor(THREADS)
    yield {
        item: submit_test(item) for item in filter(_is_marked, request.session.items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _is_marked(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True


def _is_marked(item: pytest.Item) -> bool:
    return item.get_closest_marker(MARKER_NAME) is not None
