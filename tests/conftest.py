import pytest

from tests.datasets import Dataset, build_empty_dataset, build_dirty_dataset
from tests.support import hot_key_threshold, shared_data_dir, start_session

# At this threshold, only the largest account in the dirty dataset is a hot key.
HOT_KEY_THRESHOLD = 160


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return build_dirty_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return build_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shared():
    return Dataset(shared_data_dir("sf0.01"))


@pytest.fixture
def hot(spark, odd):
    """Yield the dirty dataset with its largest account treated as a hot key, too large for one task."""
    with hot_key_threshold(spark, HOT_KEY_THRESHOLD):
        yield odd


@pytest.fixture
def data(request):
    """Return the dataset fixture selected by ``parametrize_datasets``."""
    return request.getfixturevalue(request.param)
