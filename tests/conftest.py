"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.books import write_source_tables
from tests.rough import write_dirty_tables
from tests.support import data_folder
from vetload.session import build_session
from vetload.sources.folders import StagingFolder, Folder

# DST in this zone skips the hour after midnight each September, which exposes any reliance on the session time zone.
DST_TIME_ZONE = "America/Santiago"
# The JVM uses a different time zone from the session, and only the C1 JIT compiler, which suits many tiny jobs.
JVM_OPTIONS = (
    "-Duser.timezone=GMT+05:30 -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Each Hypothesis example runs a Spark job over a long list of values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": DST_TIME_ZONE,
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def books(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows by table name, along with the default lookups, and returns the folder path."""
    return lambda **tables: write_source_tables(
        tmp_path_factory.mktemp("books"), **tables
    )


@pytest.fixture(scope="session")
def rough_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), data_folder("sf0.001"))


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Disable size-based broadcast joins by treating every table as too large to broadcast."""
    monkeypatch.setattr("vetload.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that fails the job just before or after it publishes a folder whose path matches."""

    @contextmanager
    def inject_failure(pattern: str, published: bool = False) -> Iterator[None]:
        original_publish_as = StagingFolder.publish_as

        def failing_publish_as(staging_dir: StagingFolder, target: Folder) -> None:
            should_fail = re.search(pattern, target.path)
            if published or not should_fail:
                original_publish_as(staging_dir, target)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StagingFolder, "publish_as", failing_publish_as)
            yield

    return inject_failure
