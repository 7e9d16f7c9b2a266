import os

import pytest

from clickmill import build_session, configure
from clickmill.operators.skew import HOT_KEY_THRESHOLD_CONF
from tests import odd_shop

# Test inputs are too small to benefit from the optimizing JIT, large memory pages, many tasks or checksum files.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with a low hot-key threshold and no auto-broadcast, so small inputs hit large-data code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return configure(session)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("odd"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("empty"), rows=0)
