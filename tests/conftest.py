import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from landfall import Settings, build_session
from landfall.sources.tables import StoredTable

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Results must not depend on the session time zone, so the tests use a non-UTC one.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("landfall tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture
def data(tmp_path) -> Path:
    """Return a per-test directory for input tables."""
    return tmp_path / "data"


@pytest.fixture
def work(tmp_path) -> Path:
    return tmp_path / "work"


@pytest.fixture
def settings(work) -> Settings:
    return Settings(work_dir=str(work), retry_seconds=0)


@pytest.fixture
def break_table(monkeypatch):
    """Return a helper that makes the next N writes to a table fail."""
    original_write = StoredTable._write

    def inject_failures(name, times):
        failures = iter(range(times))

        def flaky_write(table, *args):
            if name in table.folder.path and next(failures, None) is not None:
                raise ConnectionError(f"{name} is down")
            return original_write(table, *args)

        monkeypatch.setattr(StoredTable, "_write", flaky_write)

    return inject_failures


@pytest.fixture(scope="session")
def start_ahead(request):
    """Return a helper that submits a function for each job ``name`` selected for a test.

    The jobs run concurrently because a single job on a small dataset leaves most cores idle.
    """
    pool = ThreadPoolExecutor(5)

    def submit_jobs(test_func, run_job):
        items = [item for item in request.session.items if item.function is test_func]
        job_names = dict.fromkeys(item.callspec.params["name"] for item in items)
        return {name: pool.submit(run_job, name) for name in job_names}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)
