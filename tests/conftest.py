import os
import tempfile

import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ["order_lines", "order_archives", "order_csv_files", "prior_silver_orders", "prior_dimcustomer", "prior_dimproduct", "prior_dimdate"]


def data_dir(*parts: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], *parts)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
