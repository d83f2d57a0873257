from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import start_session
from tallyhouse.sources import scratch
from tests import odd_tables
from tests.support import CLUSTER_LIKE_SETTINGS, assert_scalable, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to check that it never shifts sale timestamps.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def scratch_scope():
    with scratch.scope():
        yield


@pytest.fixture
def allowed_operators() -> tuple[str, ...]:
    """Return the Python operators allowed in a query plan. The warehouse jobs need none."""
    return ()


@pytest.fixture(autouse=True)
def only_scalable_plans(allowed_operators):
    """Fail any test that writes a DataFrame, or collects one to Arrow, with a query plan that does not scale."""

    def with_plan_check(action):
        def wrapper(df):
            assert_scalable(df, allowed_operators)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
