import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetframe.session import build_session
from tests.builders import write_data_dir
from tests.model.fleet import Fleet
from tests.odd_fleet import generate_edge_case_fleet

_OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Keep multiple shuffle partitions even for tiny inputs, so that groups are actually distributed.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a synthetic fleet of edge-case rows."""
    return Fleet(
        write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_fleet())
    )


@pytest.fixture(scope="session")
def sample():
    """Return the sample tables. Set TEST_SCALE to override the default scale factor, sf0.01."""
    return Fleet(
        os.path.join(
            os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def large_sample():
    return Fleet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def side_by_side(request):
    """Provide a runner that returns ``func(**params)`` for the current test case, or re-raises its exception.

    The first case of a parametrized test runs all selected cases in a thread pool, because a single
    Spark job on a small dataset leaves most cores idle.
    """

    def get_result(func):
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            func, **item.callspec.params
                        )
        return request.node.stash[_OUTCOME_KEY].result()

    return get_result
