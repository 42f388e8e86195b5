import pytest
from pyspark.sql import SparkSession

from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.plans.inputs import load_training_snapshots
from roomtide.session import SETTINGS
from tests import made_up
from tests.support import get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SETTINGS,
        # A zone with DST and a 45-minute offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[8]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def office_rows():
    return made_up.office()


@pytest.fixture(scope="session")
def office(office_rows, tmp_path_factory):
    """Return a data directory with a small, deliberately dirty synthetic office dataset."""
    return write_tables(tmp_path_factory.mktemp("office"), **office_rows)


@pytest.fixture(scope="session")
def empty(office_rows, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(office_rows, [])
    )


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_model(spark, office):
    return OccupancyModel.fit(
        load_training_snapshots(spark, office), Boosting(rounds=3, max_depth=3)
    )
