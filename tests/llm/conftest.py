import re

import pytest

from tests.comparing import find_unscalable_operators


@pytest.fixture
def sound_plans(executed_plans):
    """Fail a test that runs a join without keys, a row-at-a-time Python UDF, or a shuffle of all rows to one partition."""
    yield
    assert find_unscalable_operators(executed_plans) == []


@pytest.fixture
def built_in_functions_only(sound_plans, executed_plans):
    """Extend `sound_plans` to also fail a test that runs any Python on the executors."""
    yield
    assert re.findall("Python|Pandas|Arrow", "".join(executed_plans)) == []
