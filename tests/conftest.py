import os
import tempfile

import pytest

from tablelab.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablelab-tests-")
    session = build_session("local[4]", app_name="tablelab-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small named tables (lists of dicts or pandas frames) as parquet under a temp base."""
    def make(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make
