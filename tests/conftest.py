import pytest

from tests import awkward_city
from zonepulse.queries.dataset import Dataset
from zonepulse.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone that observes DST, to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city(spark, tmp_path_factory) -> Dataset:
    """A small dataset with many edge cases. Its counts and features are computed once per test session."""
    data_dir = tmp_path_factory.mktemp("awkward_city")
    awkward_city.write(data_dir)
    return Dataset(spark, str(data_dir))
