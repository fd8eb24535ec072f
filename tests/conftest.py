"""Shared fixtures for the Spark session, test data directories and config overrides."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.tables import edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master(
            "local[4,2]"
        )  # Retry a failed task once, to mimic a cluster
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The tests run thousands of tiny jobs, so reduce per-job debugging, explain and codegen overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session configs for one test and restore them afterwards."""
    original_values = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limits(configure: Callable[[dict], None]) -> Callable[..., None]:
    """Override ``spark.shelfrank.*`` size limits for one test."""
    return lambda **sizes: configure(
        {f"spark.shelfrank.{name}": size for name, size in sizes.items()}
    )


@pytest.fixture
def as_if_large(configure: Callable[[dict], None], limits: Callable[..., None]) -> None:
    """Disable broadcast joins and lower size limits so that small tables exercise the large-table code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    limits(
        broadcast_bytes=0,
        hot_key_rows=20,
        block_bytes=40_000,
        tile_vectors=16,
        shard_vectors=16,
    )


@pytest.fixture
def calls_of(monkeypatch: pytest.MonkeyPatch) -> Callable[[object, str], list[tuple]]:
    """Spy on a function, recording the positional arguments of each call without changing its behavior."""

    def spy(target: object, name: str) -> list[tuple]:
        original, calls = getattr(target, name), []

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy
