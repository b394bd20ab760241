import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from beepframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="beepframe-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 stores."""
    return os.environ["TEST_DATA_DIR"]
