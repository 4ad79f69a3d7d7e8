import pytest

from platewatch.session import CHECKPOINT_DIR_CONF, build_session
from platewatch.sources.warehouse import Warehouse
from tests.odd_inputs import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
