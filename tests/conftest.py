import os

import pytest

from postsift.operators.index import PRUNE_THRESHOLD_KEY
from postsift.operators.joins import BROADCAST_LIMIT_KEY
from postsift.operators.saved_index import OPTIMIZE_THRESHOLD_KEY
from postsift.session import create_session
from postsift.sources.array_splits import BLOCK_BYTES_KEY
from tests.odd_tables import add_edge_case_tables
from tests.support import DataFolder

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        # Allow two attempts per task so tests can inject a failure into the first.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return add_edge_case_tables(DataFolder(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture
def data(spark, tmp_path):
    """Return a data folder for the test to populate with tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def no_broadcast(spark):
    """Return a session with broadcasting disabled, so every join takes its large-table path."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Results must also be independent of the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that forces index optimization, search pruning and archive splitting."""
    session = spark.newSession()
    for key, value in {
        OPTIMIZE_THRESHOLD_KEY: "0",
        PRUNE_THRESHOLD_KEY: "0",
        BLOCK_BYTES_KEY: "40",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "no_broadcast"])
def either(request):
    """Run a test with and without broadcast joins."""
    return request.getfixturevalue(request.param)
