import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from firsttry.operators.lookups import BROADCAST_LIMIT_KEY
from firsttry.session import default_settings
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to catch code that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf = SparkConf().setMaster("local[*]").setAll(settings.items())
    session = SparkSession.builder.config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run a function concurrently for a test's selected cases, as each leaves most cores idle.

    The runner returns one future per case, keyed by the values of the named parameters.
    """

    def run_cases(test_func, param_names, case_func):
        selected_items = (
            item for item in request.session.items if item.function is test_func
        )
        cases = [
            tuple(item.callspec.params[name] for name in param_names)
            for item in selected_items
        ]
        with ThreadPoolExecutor(6) as pool:
            return {case: pool.submit(case_func, *case) for case in cases}

    return run_cases


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins for all lookup tables to simulate a very large log."""
    broadcast_conf = {
        BROADCAST_LIMIT_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, broadcast_conf):
        yield
