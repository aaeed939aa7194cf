from pathlib import Path

import pytest

from tallymill.session import build_session
from tests.support import get_sample_folder, session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would, and rejects implicit cross joins."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_tables(request):
    """Parametrize over the standard sample and, if available, the edge-case sample with more nulls and duplicates."""
    sample_dir = get_sample_folder(request.param)
    if request.param == "odd" and not Path(sample_dir).is_dir():
        pytest.skip("no sample folder with odd rows")
    return sample_dir


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so every lookup table is treated as too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
