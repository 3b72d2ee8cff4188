import re

import pytest


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test on both the small-scale and large-scale code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def assert_native(writes):
    """Return a function asserting that neither a DataFrame nor any intermediate write runs Python on the executors.

    It also rejects Cartesian products and nested loop joins.
    """

    def check_plans(df):
        plans = [*writes.values(), df._jdf.queryExecution().executedPlan().toString()]
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "\n".join(plans)
        )

    return check_plans
