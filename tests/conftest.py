"""Shared pytest fixtures."""

import os
import uuid

import pytest

from stumpline.session import build_session
from stumpline.sources.warehouse import Warehouse
from tests.odd_feeds import write_edge_case_tables
from tests.support import write_tables, write_text

SMALL_FILES = {
    "matches": (
        "id,date,method,player_id,result_margin,target_runs,target_overs,umpire\n"
        "1,21-04-2009,D/L,11,6,54,9.9, Kim \n"
    ),
    "deliveries": "match_id,inning,over,batter,total_runs\n1,1,0, Bo,1\n1,1,0,Al ,4\n1,1,1,Bo,\n",
    "players": "player_id,name,average\n1, Bo ,36.9\n2,Al,0.5\n",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Results must not depend on the session time zone, so use a half-hour offset with DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("stumpline-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def sources(tmp_path):
    """Map each serving table to an input directory containing a small CSV file."""
    for table, text in SMALL_FILES.items():
        write_text(tmp_path / "input" / table / "a.csv", text)
    return {table: str(tmp_path / "input" / table) for table in SMALL_FILES}


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic tables, large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with mostly null, padded, duplicate or malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
