import os
from pathlib import Path

import pytest

from tapelake.sources.lake import Lake
from tests.sessions import start_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with start_session(tmp_path_factory.mktemp("session")) as session:
        yield session


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake partitioned by month."""
    return Lake(spark, str(tmp_path / "lake"), "first")
