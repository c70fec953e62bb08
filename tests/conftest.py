import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tickwork.session import local_session
    s = local_session(cores="*", shuffle_partitions=8, app="tickwork-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    from helpers import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from helpers import data_dir
    return data_dir("odd")
