"""Tests for catalog queries against their reference SQL, on sample, edge-case and empty data."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stormcell.plans.catalog import QUERIES, get_reference_sql

# Tested separately: these queries approximate, train models, select arbitrary rows or use the current timestamp.
QUERIES_WITHOUT_SQL = {
    "alarm_load_forecast",
    "duration_quantiles_approx",
    "outage_cause_attribution",
    "outage_duration_model",
    "outage_probability_model",
    "repair_base_placement",
}
CASES = [
    (data, name)
    for data in ("sample_data", "awkward_data", "empty_data")
    for name in QUERIES
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected cases, run concurrently because scheduling overhead dominates small queries."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("data", "name"), [case for case in CASES if case[1] in QUERIES_WITHOUT_SQL]
)
def test_query_without_sql_returns_rows_unless_input_is_empty(results, data, name):
    assert get_reference_sql(QUERIES[name]) is None
    assert (results[data, name].result().num_rows == 0) == (data == "empty_data")
