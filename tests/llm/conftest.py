import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from tests.helpers import settings

hypothesis_settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="module")
def spark(spark):
    """Use fewer shuffle partitions, since the test tables are tiny and the operators have many stages."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
