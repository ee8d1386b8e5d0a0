import os
import tempfile

import pytest

from tesoro.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="tesoro-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def tables(spark):
    """Write small hand-built tables as Parquet into a new folder; returns (write, base_dir)."""
    base = tempfile.mkdtemp(prefix="tesoro-test-", dir="/tmp")

    def write(name, rows, schema=None):
        from tesoro.sources.tables import SCHEMAS
        df = spark.createDataFrame(rows, schema or SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))
        return df

    return write, base
