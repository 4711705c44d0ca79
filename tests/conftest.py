import os

import pytest

from pedalgrid.operators.assignment import MIN_BLOCK_SIZE_CONF
from pedalgrid.operators.skew import SMALL_INPUT_SETTING
from pedalgrid.session import build_session, setting
from tests import awkward
from tests.support import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="the tables to run the jobs on, by commas: awkward, empty, or folders below TEST_DATA_DIR such as sf0.01",
    )
    parser.addoption(
        "--small-plans",
        action="store_true",
        help="let small input skip the handling of hot keys",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        # The tests run thousands of tiny queries, which is fastest with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("pedalgrid-tests", local_cores=3, settings=settings)
    # Use a zone with a DST transition inside the test data to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    session.sparkContext.setLogLevel("OFF")
    if not pytestconfig.getoption("small_plans"):
        # Force large-input plans for every job: hot keys are split, and the matcher processes multiple blocks.
        session.conf.set(SMALL_INPUT_SETTING, 0)
        session.conf.set(MIN_BLOCK_SIZE_CONF, 60)
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the operators to split hot keys, which they normally skip for small inputs."""
    with setting(spark, SMALL_INPUT_SETTING, "0"):
        yield


@pytest.fixture
def plain_plans(spark):
    """Let small input skip the handling of hot keys, for jobs of many steps whose operators other tests cover."""
    with setting(spark, SMALL_INPUT_SETTING, str(2**23)):
        yield


@pytest.fixture
def as_micro_batches(spark, plain_plans):
    """Use the production plans and block size for small inputs, for tests that run many small steps."""
    with setting(spark, MIN_BLOCK_SIZE_CONF, "1000"):
        yield


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Return the dataset selected by ``--tables``."""
    if request.param not in ("awkward", "empty"):
        return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))
    rows_by_table = awkward.tables() if request.param == "awkward" else {}
    dataset = Dataset.build(
        spark, tmp_path_factory.mktemp(request.param), **rows_by_table
    )
    dataset.rich = bool(rows_by_table)
    return dataset


@pytest.fixture(scope="session")
def month(spark):
    """Return one month of data for a fleet large enough to train models on."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
