import os

import pytest
from pyspark.sql import DataFrameWriter

from blottermap.session import build_session
from tests.builders import get_physical_plan
from tests.comparison import DuckDbReference


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir):
    return DuckDbReference(data_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def sampled_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that the test samples."""
    df_class = type(spark.range(0))
    plans, original_sample = [], df_class.sample

    def capture_plan(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", capture_plan)
    return plans
