import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("attempts", "students", "courses", "student_updates")


def data_dir(name: str) -> str:
    """A folder of the test tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch():
    path = tempfile.mkdtemp(prefix="seatwise-tests-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


@pytest.fixture(scope="session")
def spark(scratch):
    s = (SparkSession.builder.master("local[4]").appName("seatwise-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
