"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from floodgauge.operators.slicing import MIN_ROWS_SETTING
from floodgauge.session import create_session, session_settings
from tests.rough_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = create_session("floodgauge tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the slicing threshold so larger test keys count as skewed, like a busy host at scale."""
    with session_settings(
        spark, {MIN_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 2}
    ):
        yield


@pytest.fixture
def few_state_partitions(spark):
    """Limit streaming state store partitions, since each writes a file per micro-batch."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written, checkpointed or collected in a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    return plans


@pytest.fixture(params=["whole", "sliced"])
def either_slicing(request):
    """Run a test both with and without slicing of skewed keys."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def fleet():
    """Return the data directory for a recorded fleet of about 40 clusters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_fleet():
    """Return the data directory for a recorded fleet of five clusters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_fleet(spark, tmp_path_factory):
    """Generate a small fleet dataset with many ties, nulls and edge cases, and return its path."""
    data_dir = tmp_path_factory.mktemp("rough-fleet")
    write_edge_case_fleet(data_dir, seed=1)
    return str(data_dir)
