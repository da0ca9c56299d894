import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimcast.models.features import FeatureSpace
from claimcast.schema import feature_columns
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Use a non-UTC time zone and tiny Arrow batches to expose assumptions about either."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory of the small tables with edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_edge_case_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def narrow_claims(spark) -> DataFrame:
    return spark.createDataFrame(made_up.make_narrow_claims())


@pytest.fixture(scope="session")
def narrow_space(narrow_claims) -> FeatureSpace:
    return FeatureSpace.fit([narrow_claims], feature_columns(narrow_claims))
