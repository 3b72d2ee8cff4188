"""Test that every query expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, settings

QUERIES_WITH_SQL = {
    name.lower(): (
        getattr(import_module(f"trailmart.plans.{module_name}"), name.lower()),
        sql,
    )
    for module_name in (
        "streams",
        "marts",
        "dashboard",
        "events",
        "quality",
        "audience",
        "journeys",
    )
    for name, sql in vars(import_module(f"trailmart.plans.{module_name}_sql")).items()
    if name[0].isupper() and isinstance(sql, str)
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Return a future per selected query on one dataset. Comparisons mostly wait on Spark, so they run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    with settings(
        spark, LARGE_SCALE_CONF if request.param == "messy" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, *args)
            for name, args in QUERIES_WITH_SQL.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
