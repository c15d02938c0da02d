"""Shared fixtures for the Spark session, sample data and per-test synthetic raw feeds."""

import os
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest

from careops.session import create_session
from careops.sources.files import Folder
from tests.support import LandingZone, disable_broadcast_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On small datasets, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to catch logic that lets the session time zone shift timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with broadcast joins enabled, then disabled to simulate data too large to broadcast."""
    with (
        disable_broadcast_joins(spark) if request.param == "shuffle" else nullcontext()
    ):
        yield


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects a failure just before a table's next (or n-th) write commits."""

    @contextmanager
    def fail_before_commit(table: str, write_number: int | None = None):
        original_create_text = Folder.create_text

        def create_text_or_fail(folder, name, text):
            if name.startswith(f"{table}/") and write_number in (
                None,
                int(Path(name).stem),
            ):
                raise RuntimeError("stopped for the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
