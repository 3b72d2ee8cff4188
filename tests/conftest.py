import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import LARGE_SCALE_CONF, settings, write_tables
from tests.messy_shop import generate_messy_tables
from trailmart.session import build_session
from trailmart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Path to a dataset large enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize over the input directories. The messy dataset runs with the large-scale config."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
