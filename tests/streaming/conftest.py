import pytest

from tests.support.messy import IncrementalLanding


@pytest.fixture
def trickle(inbox) -> IncrementalLanding:
    return IncrementalLanding(inbox)
