import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
