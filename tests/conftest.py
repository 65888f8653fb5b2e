import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from crmlens import tables


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crmlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crmlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in tables.CRM_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables.table_path(sf001, name)}')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="crmlens-test-")
