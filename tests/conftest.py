import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON
from seatcast.plans import cohorts
from seatcast.plans.geography import Geography
from seatcast.plans.numeric import numeric_model_table
from seatcast.session import get_session, materialize
from seatcast.sources.catalog import Sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that sets Spark session options, and restore them after the test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


def _generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of a dataset with enough labelled rows to evaluate models."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sources(spark, data_dir) -> Sources:
    return Sources.from_parquet(spark, data_dir)


@pytest.fixture(scope="session")
def geography(sources) -> Geography:
    return Geography(sources, SEASON)


@pytest.fixture(scope="session")
def cohort(sources) -> DataFrame:
    return materialize(cohorts.training_table(sources, SEASON.as_of, SEASON))


@pytest.fixture(scope="session")
def enriched(cohort, geography) -> DataFrame:
    return materialize(geography.enrich(cohort))


@pytest.fixture(scope="session")
def numeric(cohort, geography) -> DataFrame:
    return materialize(numeric_model_table(cohort, geography, SEASON))


@pytest.fixture(scope="session")
def open_offers(sources, geography) -> DataFrame:
    return materialize(
        geography.enrich(cohorts.scoring_table(sources["current_offers"], SEASON))
    )
