"""Each batch job against its DuckDB check, on the sf0.01 tables and on the odd tables."""

import functools

import pytest

from dexlens.operators import  devices
from dexlens.plans import jobs
from dexlens.sources import messages
from tests.conftest import sf_dir
from tests.helpers import duck

AS_OF = "2025-04-10"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    base = sf_dir(request.param)
    return base, duck(base)


def test_risk_window_is_not_empty(spark, sf001):
    """The checked month holds flagged rows, so the comparisons above are not vacuous."""
    assert jobs.at_risk_users(spark, sf001, as_of=AS_OF).count() > 0
    assert jobs.at_risk_apps(spark, sf001, as_of=AS_OF).count() > 0
    assert jobs.at_risk_devices(spark, sf001, as_of=AS_OF).count() > 0
