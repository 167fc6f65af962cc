import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from rollbook.session import build_session

    s = build_session(
        "rollbook-tests",
        "local[4]",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8", "spark.driver.memory": "6g",
         "spark.ui.showConsoleProgress": "false"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def table_dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/sf0.001", f"{root}/odd"]
