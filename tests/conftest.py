from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from floorcost import files
from floorcost.session import build_session
from tests.made_up import generate_messy_tables, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # DST skips midnight in this zone, which checks that results are time zone independent.
        "spark.sql.session.timeZone": "America/Havana",
    }
    # Start outside the repository so Python workers can't import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path_factory) -> Callable[..., str]:
    """Write the given rows per table to a new source directory; other tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[..., None]:
    """Inject one failure between writing a matching directory's data and its commit marker."""
    original_touch = files.touch

    def inject_failure(matches: Callable[[str], bool], skip: int = 0) -> None:
        failure_schedule = iter([False] * skip + [True])

        def failing_touch(spark: SparkSession, path: str) -> None:
            if matches(path) and next(failure_schedule, False):
                raise InterruptedError("stopped by the test")
            original_touch(spark, path)

        monkeypatch.setattr(files, "touch", failing_touch)

    return inject_failure
