import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tickwise.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(8, "tickwise-tests")


@pytest.fixture(scope="session")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(data_root(), "odd")
