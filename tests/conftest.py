import pytest

from txnrisk.operators.slicing import MIN_ROWS_SETTING
from txnrisk.session import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans by disabling automatic broadcast joins and splitting groups into small slices."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_ROWS_SETTING: "20"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
