"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from types import ModuleType

import pytest
from pyspark.sql import SparkSession

from larder.session import get_session
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a small local session that retries failed tasks once. Its time zone is deliberately far from UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Most generated code runs only once in tests, so the optimizing JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a sample dataset large enough to evaluate estimates and models."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a dataset with nulls, duplicates, boundary values and adversarial strings."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force large-table code paths by disabling broadcast joins and using more shuffle partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def written_by(monkeypatch: pytest.MonkeyPatch) -> Callable[[ModuleType], dict]:
    """Return a function that records the DataFrames a module materializes, keyed by purpose."""

    def spy_on_module(module: ModuleType) -> dict:
        dfs_by_purpose = {}
        materialize = module.materialize

        def materialize_spy(df, purpose):
            dfs_by_purpose[purpose] = df
            return materialize(df, purpose)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return dfs_by_purpose

    return spy_on_module


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
