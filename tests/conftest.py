import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from rillwork.session import create_local_session
from rillwork.storage import scratch_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        cores=8,
        settings={
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                f"-XX:+UseParallelGC -Xmn256m -Dderby.stream.error.file={scratch_dir}/derby.log"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use an unusual UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def scratch_tables(spark):
    """Return a function that lists the contents of the session's scratch directory."""
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    return lambda: set(scratch_dir.glob("*"))


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Return a function that runs `case_fn(session, name)` concurrently for a test's selected cases.

    Small streaming jobs are mostly idle, so a thread pool saves time. Each parametrized test then
    looks up its own future by name.
    """

    def run_cases(test_fn, case_fn) -> dict[str, Future]:
        selected_items = [
            item for item in request.session.items if item.function is test_fn
        ]
        names = [item.callspec.params["name"] for item in selected_items]
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(case_fn, spark.newSession(), name) for name in names
            }

    return run_cases
