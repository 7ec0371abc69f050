import os
from contextlib import contextmanager

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.brute_force.common import Tables
from tests.comparing import get_physical_plan
from tickframe.operators.blocks import BLOCK_ROWS_SETTING
from tickframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return realistic sample tables."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return small edge-case tables with ties, duplicates, nulls and malformed text."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return Tables(folder)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides):
        original_values = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in original_values.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def blocks_of(settings):
    """Return a context manager that sets the row count above which a series is treated as a hot key."""
    return lambda block_rows: settings({BLOCK_ROWS_SETTING: block_rows})


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Record the physical plan of every DataFrame that is written, streamed, counted or collected."""
    plans, dataframe_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df, "simple")) or action(df)

    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_capture(getattr(dataframe_class, name))
        )
    for name in ("write", "writeStream"):
        monkeypatch.setattr(
            dataframe_class,
            name,
            property(with_plan_capture(getattr(dataframe_class, name).fget)),
        )
    return plans
